"""Split rows into contiguous shards of roughly equal byte size, using only built-in SQL functions.

The cumulative byte range is divided into equal intervals. Each row is assigned to the shard that contains its
midpoint, so a shard's size differs from the mean by less than the largest row at its boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions.text import as_column
from ridelog.llm.prefix_sums import compute_prefix_sums
from ridelog.llm.rows import ADDRESS_COLUMNS, field, pack, pack_with_address, unpack
from ridelog.operators.skew import join_lookup, join_on_unique_keys
from ridelog.scratch import materialize_as_parquet

RECORD_OVERHEAD_BYTES = 16


def record_bytes(text: Column | str, overhead: int = RECORD_OVERHEAD_BYTES) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed per-record overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead


def assign_shards(
    df: DataFrame, num_shards: int, size: Column | str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards - 1``, following ``order_by``) and ``slot`` (consecutive from 0 in each shard).

    No rows are dropped. Nulls sort first, and ties and duplicate rows get distinct slots. A null or negative size is
    treated as 0. Shards can be empty if a row is larger than a shard or there are too few rows. Existing ``shard``
    and ``slot`` columns are replaced. The input is shuffled and materialized twice, so exclude text columns or use
    ``shard_documents`` instead.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    sort_keys = {f"key_{i}": as_column(key) for i, key in enumerate(order_by)}
    packed_df = pack(
        df, size=F.greatest(as_column(size).cast("long"), F.lit(0)), **sort_keys
    )
    offsets_df, totals = compute_prefix_sums(
        packed_df, list(sort_keys), offset=F.col("size"), rank=F.lit(1)
    )

    # Use decimal arithmetic because the byte offset times the shard count can overflow 64 bits.
    shard_expr = f"(2 * CAST(offset AS DECIMAL(20, 0)) + size) * {int(num_shards)} DIV {2 * max(totals['offset'], 1)}"
    sharded_df = offsets_df.withColumn(
        "shard", F.least(F.expr(shard_expr), F.lit(num_shards - 1)).cast("int")
    )
    first_ranks = materialize_as_parquet(
        sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    with_slots_df = join_lookup(sharded_df, first_ranks, ["shard"]).withColumn(
        "slot", F.col("rank") - F.col("first_rank")
    )
    return unpack(with_slots_df, "shard", "slot")


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[str] = (),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``assign_shards`` to documents, sized by ``record_bytes``. Texts are shuffled at most once.

    Rows are sorted by ``order_by``, with ties broken by storage order: file name, then row index within the file.
    Documents that were written in training order therefore keep that order.
    """
    packed_df = pack_with_address(docs)
    sort_keys = {f"key_{i}": field(name) for i, name in enumerate(order_by)}
    sizes_df = packed_df.withColumns(
        {"size": record_bytes(field(text_col)), **sort_keys}
    ).drop("row")
    # Sort by path length before path, so that part 100000 follows part 99999.
    plan_df = assign_shards(
        sizes_df, num_shards, "size", [*sort_keys, F.length("path"), "path", "index"]
    )
    assignments = materialize_as_parquet(
        plan_df.select(*ADDRESS_COLUMNS, "shard", "slot")
    )
    return unpack(
        join_on_unique_keys(packed_df, assignments, ADDRESS_COLUMNS), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write each shard as one Parquet file, sorted by slot, to ``shard=N`` under ``output_dir``, which must not exist."""
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)
