"""Association rules that predict a ride's purpose from its category and locations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelog.operators.cleaning import is_complete
from ridelog.operators.skew import join_lookup
from ridelog.schema import ROUTE
from ridelog.scratch import Materialized, materialize

CONDITION_COLUMNS = ("categoria", *ROUTE)


def purpose_rules(
    rides: DataFrame,
    min_rides: int = 5,
    one_in: int = 10_000,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules of the form (category, locations) -> purpose, with their confidence and lift.

    A rule's antecedent sets one, two or all of the condition columns and leaves the others null. The minimum support
    is ``min_rides`` rides or ``1 / one_in`` of the rides with a non-null purpose, whichever is greater.

    A value below the minimum support cannot appear in any rule (the Apriori principle). The first pass finds the
    frequent values, at most ``one_in`` per column. The second computes exact counts over them for all seven column
    subsets. Rare purposes are grouped together, so even the most frequent antecedent has at most ``one_in + 1`` rows.
    """
    rides_with_purpose = rides.filter(F.col("proposito").isNotNull()).select(
        *CONDITION_COLUMNS, "proposito"
    )
    value_counts = (
        rides_with_purpose.unpivot([], rides_with_purpose.columns, "column", "value")
        .groupBy("column", "value")
        .count()
    )
    materialized_counts = materialize(value_counts, cells=F.sum("count"))
    total_rides = (materialized_counts.metrics["cells"] or 0) // len(
        rides_with_purpose.columns
    )
    min_support = max(min_rides, -(-total_rides // one_in))
    frequent_values = materialize(
        materialized_counts.rows.filter(F.col("count") >= min_support)
    )
    for name in (*ROUTE, "proposito"):
        rides_with_purpose = _nullify_rare_values(
            rides_with_purpose, name, frequent_values
        )

    subsets = [
        subset for size in (1, 2, 3) for subset in combinations(CONDITION_COLUMNS, size)
    ]
    purpose_cols = ["proposito", "proposito_rides"]
    confidence = F.col("rule_rides") / F.col("condition_rides")
    return (
        rides_with_purpose.groupBy(*CONDITION_COLUMNS, *purpose_cols)
        .count()
        .select(
            F.inline(F.array(*map(_build_antecedent, subsets))), *purpose_cols, "count"
        )
        .dropna(how="all", subset=CONDITION_COLUMNS)
        .groupBy(*CONDITION_COLUMNS, *purpose_cols)
        .agg(F.sum("count").alias("rule_rides"))
        .withColumn(
            "condition_rides",
            F.sum("rule_rides").over(Window.partitionBy(*ROUTE, "categoria")),
        )
        .filter(
            F.col("proposito").isNotNull()
            & (F.col("rule_rides") >= min_support)
            & (confidence >= min_confidence)
        )
        .select(
            *CONDITION_COLUMNS,
            "proposito",
            "condition_rides",
            "rule_rides",
            confidence.alias("confidence"),
            (confidence * total_rides / F.col("proposito_rides")).alias("lift"),
        )
    )


def _nullify_rare_values(
    rides: DataFrame, name: str, frequent_values: Materialized
) -> DataFrame:
    """Replace a column's rare values with null, and add the count of each frequent value as ``<name>_rides``."""
    count_col = f"{name}_rides"
    lookup = frequent_values.narrow(
        lambda df: df.filter(F.col("column") == name)
        .drop("column")
        .toDF(name, count_col)
    )
    return join_lookup(rides, lookup, [name], "left").withColumn(
        name, F.when(F.col(count_col).isNotNull(), F.col(name))
    )


def _build_antecedent(fixed: Sequence[str]) -> Column:
    """Build a struct of the condition columns with only the ``fixed`` ones set, or null if any of those is null."""
    fields = [
        F.col(name) if name in fixed else F.lit(None).cast("string").alias(name)
        for name in CONDITION_COLUMNS
    ]
    return F.when(is_complete(fixed), F.struct(*fields))
