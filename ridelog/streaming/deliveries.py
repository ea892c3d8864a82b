"""Streaming refresh of the gold table from deliveries that overwrite whole days.

A delivery may span several micro-batches, and deliveries may arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelog.operators.cleaning import clean_rides
from ridelog.operators.ranking import top_n_per_group
from ridelog.operators.summary import daily_summary
from ridelog.schema import DAY
from ridelog.sinks.tables import rewrite_partitions
from ridelog.sources.tables import collect_partition_keys, read_partitions
from ridelog.streaming.runtime import StreamOptions, prepare_table, start_foreach_batch
from ridelog.table import Table


def start_delivery_refresh(
    batches: DataFrame, gold: Table, options: StreamOptions
) -> StreamingQuery:
    """Upsert daily summaries into ``gold``, using the highest ``batch_no`` that has clean rides for each day.

    The streaming state holds one running aggregate per day and delivery, so individual rides are not stored or reread.
    """
    summary_df = daily_summary(clean_rides(batches), also_by=["batch_no"])
    prepare_table(batches.sparkSession, gold, summary_df.schema, DAY)

    def upsert_summaries(updates_df: DataFrame, _batch_id: int) -> None:
        days = collect_partition_keys(updates_df, [DAY])
        existing_df = read_partitions(updates_df.sparkSession, gold, days)
        # Within a delivery, the summary with more rides is the more complete one. A replay selects the same row.
        latest_df = top_n_per_group(
            updates_df.unionByName(existing_df),
            [DAY],
            [F.desc("batch_no"), F.desc("qt_corr")],
            1,
        )
        rewrite_partitions(latest_df, gold, days)

    return start_foreach_batch(summary_df, upsert_summaries, options, "update")
