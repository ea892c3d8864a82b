"""Change detection across incoming batches and stored data. ``batches`` are cleaned rides with a ``batch_no``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelog.operators.skew import join_lookup
from ridelog.schema import DAY, MEASURES, RIDE_COLUMNS
from ridelog.scratch import materialize

_BASELINE_BATCH_NO = -(2**62)


def compare_overwrite_scopes(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the stored rides that each batch would replace under three overwrite scopes, as a dry run.

    ``rows_by_day`` matches the batch's days, ``rows_by_lists`` both its days and its categories, and ``rows_by_pairs``
    only its exact (day, category) pairs. Both sides are aggregated to day and category level before the join.
    """
    stored_pairs = materialize(
        stored.groupBy(DAY, "categoria").agg(F.count("*").alias("rides"))
    ).rows
    batch_pairs = materialize(
        batches.select("batch_no", DAY, "categoria").distinct()
    ).rows
    batch_days = batch_pairs.select("batch_no", DAY).distinct()
    batch_categories = batch_pairs.select("batch_no", "categoria").distinct()
    overwrite_counts = (
        stored_pairs.join(batch_days, DAY)
        .join(
            batch_categories.withColumn("listed", F.lit(True)),
            ["batch_no", "categoria"],
            "left",
        )
        .join(
            batch_pairs.withColumn("paired", F.lit(True)),
            ["batch_no", DAY, "categoria"],
            "left",
        )
        .groupBy("batch_no")
        .agg(
            F.sum("rides").alias("rows_by_day"),
            F.sum(F.when(F.col("listed"), F.col("rides"))).alias("rows_by_lists"),
            F.sum(F.when(F.col("paired"), F.col("rides"))).alias("rows_by_pairs"),
        )
    )
    key_counts = batch_pairs.groupBy("batch_no").agg(
        F.count_distinct(DAY).alias("day_keys"),
        F.count_distinct("categoria").alias("category_keys"),
    )
    return key_counts.join(overwrite_counts, "batch_no", "left").fillna(0)


def diff_redeliveries(baseline: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the rides whose row count changed when their day was redelivered, with ``old_copies`` and ``new_copies``.

    Each ride is tagged with the comparisons that its day takes part in, as the new side, the old side or both. A single
    aggregation then computes all the diffs, and days delivered only once are filtered out before the shuffle.
    """
    rides = baseline.withColumn("delivery", F.lit(_BASELINE_BATCH_NO)).unionByName(
        batches.withColumn("delivery", F.col("batch_no").cast("long")).drop("batch_no")
    )
    day_window = Window.partitionBy(DAY).orderBy("delivery")
    comparisons = (
        rides.select(DAY, "delivery")
        .distinct()
        .withColumn(
            "new_in", F.when(F.row_number().over(day_window) > 1, F.col("delivery"))
        )
        .withColumn("old_in", F.lead("delivery").over(day_window))
        .filter(F.col("new_in").isNotNull() | F.col("old_in").isNotNull())
    )
    is_new = F.col("compared_in") == F.col("delivery")
    return (
        join_lookup(rides, materialize(comparisons), [DAY, "delivery"])
        .withColumn("compared_in", F.explode(F.array("new_in", "old_in")))
        .filter(F.col("compared_in").isNotNull())
        .groupBy(F.col("compared_in").cast("int").alias("batch_no"), *RIDE_COLUMNS, DAY)
        .agg(
            F.count_if(~is_new).alias("old_copies"),
            F.count_if(is_new).alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
    )


def classify_summary_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming summary row with its upsert ``outcome``: ``inserted``, ``updated`` or ``unchanged``."""
    stored_measures = stored.select(DAY, F.struct(*MEASURES).alias("before"))
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.struct(*MEASURES).eqNullSafe(F.col("before")), "unchanged")
        .otherwise("updated")
    )
    return incoming.join(stored_measures, DAY, "left").select(
        DAY, *MEASURES, outcome.alias("outcome")
    )


def find_summary_mismatches(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the days where the stored and expected summaries differ, with ``stored_rides`` and ``correct_rides``.

    The ``fault`` is ``missing`` if the day is not stored, ``orphaned`` if it is not expected, and ``outdated`` otherwise.
    """
    stored = stored.select(DAY, F.struct(*MEASURES).alias("stored"))
    expected = expected.select(DAY, F.struct(*MEASURES).alias("correct"))
    mismatch_type = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("correct"), "orphaned")
        .otherwise("outdated")
    )
    mismatches = stored.join(expected, DAY, "full").filter(
        ~F.equal_null("stored", "correct")
    )
    return mismatches.select(
        DAY,
        mismatch_type.alias("fault"),
        F.col("stored.qt_corr").alias("stored_rides"),
        F.col("correct.qt_corr").alias("correct_rides"),
    )


def build_summary_versions(summaries: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from summary rows tagged with ``from_run``. ``to_run`` is null for current versions.

    A run that leaves a day's measures unchanged creates no new version. Each window partition holds one row per run.
    """
    day_window = Window.partitionBy(DAY).orderBy("from_run")
    measures = F.struct(*MEASURES)
    return (
        summaries.withColumn(
            "changed", ~measures.eqNullSafe(F.lag(measures).over(day_window))
        )
        .filter("changed")
        .select(
            DAY,
            "from_run",
            F.lead("from_run").over(day_window).alias("to_run"),
            *MEASURES
        )
    )


def summary_as_of(versions: DataFrame, run_no: int) -> DataFrame:
    """Return a snapshot of the daily summary as of the end of the given run."""
    is_unexpired = F.col("to_run").isNull() | (F.col("to_run") > run_no)
    return versions.filter((F.col("from_run") <= run_no) & is_unexpired).select(
        DAY, *MEASURES
    )
