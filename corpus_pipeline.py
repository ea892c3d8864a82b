"""Build training shards from raw documents: filter by language, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. All stages except the last preserve their input columns, including extra ones, and all return an empty
result for empty input. Each result is materialized before the next stage reads it, so losing an executor only requires
recomputing part of one stage.

Run as a script to execute all stages and write one file per shard: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ridelog.llm import queries
from ridelog.llm.decontamination import drop_contaminated
from ridelog.llm.language import filter_languages, train_language_model
from ridelog.llm.mixing import mix_documents
from ridelog.llm.sharding import shard_documents, write_shards
from ridelog.llm.simhash import drop_near_duplicates
from ridelog.scratch import new_scratch_path
from ridelog.session import build_session
from ridelog.sources.datasets import read_dataset


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half of their words in one language, using a model trained on ``lang``.

    Texts that are null or contain no letters are dropped. Duplicate rows and documents with a null ``lang`` are
    classified normally. If no document has a ``lang``, there are no training labels and all rows are kept.
    """
    model = train_language_model(docs)
    return filter_languages(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Exact duplicates are also removed, and all texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.HAMMING_RADIUS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word n-gram with the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_dataset(spark, sf_dir, queries.BENCHMARK), queries.WINDOW_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights, and sort the result into training order.

    Upsampled rows keep their ids. Null is treated as a separate source, and texts without words are dropped.
    """
    return mix_documents(docs, queries.CURRICULUM, with_position=False)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, following the stored row order.

    Every row gets a unique position, including duplicates and rows with missing values.
    """
    return shard_documents(docs, queries.NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as input to the next stage."""
    docs = read_dataset(spark, sf_dir, queries.DOCUMENTS)
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.tables), args.output)
