"""Exploratory analysis of the medallion layers. ``layers`` maps each layer name to its DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.functions.dates import parse_day_key
from ridelog.schema import DAY


def register_views(layers: Mapping[str, DataFrame]) -> None:
    """Register each layer as a temporary view with the same name."""
    for name, df in layers.items():
        df.createOrReplaceTempView(name)


def count_layer_rows(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each layer."""
    return _union_results(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in layers.items()}
    )


def show_layers(layers: Mapping[str, DataFrame], num_rows: int = 5) -> None:
    """Print each layer's name, schema and up to ``num_rows`` arbitrary rows."""
    for name, df in layers.items():
        print(name)
        df.printSchema()
        df.show(num_rows)


def profile_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Profile bronze, silver and gold as (``finding``, ``item``, ``amount``) rows, and register the layers as views.

    The findings are the ``rows`` per layer, silver's ride counts per ``category`` and per ``partition``, and gold's
    daily business and personal ride counts as ``business_day`` and ``personal_day``.
    """
    register_views(layers)
    silver, gold = layers["silver"], layers["gold"]
    metrics = {
        "rows": count_layer_rows(layers),
        "category": silver.groupBy("categoria").count(),
        "partition": silver.groupBy(DAY).count(),
        "business_day": gold.sparkSession.sql(
            "SELECT DT_REFE, QT_CORR_NEG FROM gold WHERE QT_CORR_NEG > 0"
        ),
        "personal_day": gold.filter(F.col("qt_corr_pess") > 0).select(
            DAY, "qt_corr_pess"
        ),
    }
    return _union_results(
        {name: df.toDF("item", "amount") for name, df in metrics.items()}
    ).toDF("finding", "item", "amount")


def preview_layers(layers: Mapping[str, DataFrame], num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows per layer as JSON, so layers with different schemas can be unioned."""

    def build_preview(df: DataFrame) -> DataFrame:
        sample = df.limit(num_rows).agg(
            F.collect_list(F.to_json(F.struct("*"))).alias("shown")
        )
        return sample.select(
            F.posexplode("shown").alias("row_no", "row_json")
        ).withColumn("row_no", F.col("row_no") + 1)

    return _union_results({name: build_preview(df) for name, df in layers.items()})


def day_census(rides: DataFrame) -> DataFrame:
    """Profile each day partition: ride count, share of all rides, date validity and the total number of partitions."""
    daily_counts = rides.groupBy(DAY).agg(F.count("*").alias("rides"))
    totals = daily_counts.agg(
        F.struct(F.sum("rides").alias("rides"), F.count("*").alias("days"))
    ).scalar()
    return daily_counts.withColumn("overall", totals).select(
        DAY,
        "rides",
        (F.col("rides") / F.col("overall.rides")).alias("share"),
        parse_day_key(DAY).isNotNull().alias("is_real_date"),
        F.col("overall.days").alias("partition_count"),
    )


def _union_results(results: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.select(F.lit(name).alias("layer"), "*") for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
