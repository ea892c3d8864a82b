"""Data quality checks and profiling for raw data. Each reads its input once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.errors import ValidationError
from ridelog.functions.dates import day_key
from ridelog.functions.numbers import parse_distance
from ridelog.functions.text import column_named, is_blank
from ridelog.operators.cleaning import is_complete
from ridelog.schema import BUSINESS, DAY, PERSONAL, REQUIRED_COLUMNS, REQUIRED_VALUES
from ridelog.sources.literals import create_literal_df


def find_missing_columns(
    rows: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> list[str]:
    """Return the required columns that are missing from the schema. Matching is case-sensitive."""
    return [name for name in required if name not in rows.columns]


def require_columns(
    rows: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the input unchanged, or raise a ``ValidationError`` listing the missing required columns."""
    missing = find_missing_columns(rows, required)
    if missing:
        raise ValidationError(f"required columns are missing: {', '.join(missing)}")
    return rows


def has_no_nulls(rows: DataFrame, columns: Sequence[str] = REQUIRED_VALUES) -> bool:
    """Return whether the columns contain no nulls. Short-circuits on the first null."""
    return rows.filter(~is_complete(columns)).isEmpty()


def null_counts(
    rows: DataFrame, required: Sequence[str] = REQUIRED_VALUES
) -> DataFrame:
    """Return a null-count check per column, plus a ``required`` check counting the rows that cleaning would drop."""
    checks = [(name, column_named(name).isNull()) for name in rows.columns] + [
        ("required", ~is_complete(required))
    ]
    results = [
        F.struct(
            F.lit(name).alias("check_name"), F.count_if(is_null).alias("null_rows")
        )
        for name, is_null in checks
    ]
    return (
        rows.agg(F.array(*results).alias("results"), F.count("*").alias("total_rows"))
        .select(F.inline("results"), "total_rows")
        .withColumn("passed", F.col("null_rows") == 0)
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile each column: exact distinct count (including null), blank count, maximum length and non-null mode."""
    column_values = [
        F.struct(
            F.lit(name).alias("column_name"),
            column_named(name).cast("string").alias("value"),
        )
        for name in rows.columns
    ]
    frequencies = (
        rows.select(F.inline(F.array(*column_values)))
        .groupBy("column_name", "value")
        .count()
    )
    most_frequent = F.min(
        F.when(
            F.col("value").isNotNull(),
            F.struct((-F.col("count")).alias("rarity"), "value"),
        )
    )
    profiles = frequencies.groupBy("column_name").agg(
        F.count("*").alias("distinct_values"),
        F.sum(F.when(is_blank("value"), F.col("count"))).alias("blank_rows"),
        F.max(F.length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_rows"),
    )
    column_names = create_literal_df(
        rows.sparkSession, [(name,) for name in rows.columns], "column_name string"
    )
    return column_names.join(profiles, "column_name", "left").fillna(
        0, ["distinct_values", "blank_rows", "top_rows"]
    )


def reconcile_layers(raw: DataFrame) -> DataFrame:
    """Reconcile bronze and silver row counts per day, and count the rows each group of summary measures excludes."""
    is_valid = is_complete()
    return raw.groupBy(day_key("data_inicio").alias(DAY)).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~is_valid).alias("dropped_rows"),
        F.count_if(is_valid).alias("silver_rows"),
        F.count_if(is_valid & ~F.lower("categoria").isin(BUSINESS, PERSONAL)).alias(
            "other_category"
        ),
        F.count_if(is_valid & F.col("proposito").isNull()).alias("undeclared_purpose"),
        F.count_if(is_valid & parse_distance("distancia").isNull()).alias(
            "unreadable_distance"
        ),
    )
