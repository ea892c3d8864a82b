"""Distributed training of text classifiers with iterative parameter mixing (McDonald, Hall and Mann, 2010).

A bounded sample of labelled texts is partitioned into shards of similar size. In each epoch, one task trains on each
shard, starting from the shared model, and Spark averages the resulting parameters. No text leaves the executors.
Sampling, sharding and ordering are determined by id hashes, so the model does not depend on the input partitioning.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.llm.batches import sanitize_utf8
from ridelog.scratch import materialize_as_parquet

ShardTrainer = Callable[[pa.Array, np.ndarray], dict[str, np.ndarray]]

# Multiples of this step sum exactly in floating point, so means do not depend on task completion order.
_QUANTIZATION_STEP = 2.0**-24


def sample_examples(
    texts: DataFrame,
    labels: DataFrame,
    limit: int,
    inverse_weight: Column | float = 1.0,
) -> DataFrame:
    """Sample up to ``limit`` examples (``id``, ``label``, ``text``), one per id.

    Args:
        texts: Rows with ``id`` and ``text``. The sampled ids are broadcast to avoid shuffling this table.
        labels: Rows with ``id`` and ``label``, unique by id.
        inverse_weight: Inverse sampling weight. Doubling it makes a label row half as likely to be sampled.
    """
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "id"), 1).cast("double")
        * inverse_weight
    )
    sampled_labels = labels.orderBy(sample_key, "id").limit(limit).select("id", "label")
    examples = texts.join(F.broadcast(sampled_labels), "id")
    return examples.groupBy("id", "label").agg(
        F.max(sanitize_utf8(F.col("text"))).alias("text")
    )


class TrainingShards:
    """Training examples partitioned into ``count`` shards of about ``shard_bytes``, cached within a ``with`` block."""

    def __init__(self, examples: DataFrame, shard_bytes: int):
        materialized = materialize_as_parquet(examples)
        num_partitions = max(1, math.ceil(materialized.size_bytes / shard_bytes))
        hashed = materialized.rows.select(
            F.xxhash64("id").alias("lot"), "label", "text"
        )
        shard_id = F.pmod("lot", F.lit(num_partitions)).cast("int")
        self.count = hashed.select(shard_id).distinct().count()
        self.examples = hashed.repartitionById(num_partitions, shard_id)

    def __enter__(self) -> "TrainingShards":
        self.examples.persist()
        return self

    def __exit__(self, *_exc_info) -> None:
        self.examples.unpersist()

    def learn(self, trainer: ShardTrainer, *value_cols: str) -> DataFrame:
        """Run ``trainer(texts, labels)`` on every shard and average the resulting ``value_cols`` by ``feature``.

        A feature missing from a shard's output counts as 0 for that shard.
        """

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if buffered := list(batches):
                shard = pa.Table.from_batches(buffered).sort_by("lot")
                yield pa.record_batch(
                    trainer(shard["text"].combine_chunks(), shard["label"].to_numpy())
                )

        schema = ", ".join(
            ["feature bigint", *(f"{name} double" for name in value_cols)]
        )
        shard_params = self.examples.mapInArrow(train_partition, schema)
        means = [
            (
                F.sum(F.rint(F.col(name) / _QUANTIZATION_STEP))
                * _QUANTIZATION_STEP
                / self.count
            ).alias(name)
            for name in value_cols
        ]
        return shard_params.groupBy("feature").agg(*means)
