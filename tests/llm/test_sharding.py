"""Tests for splitting documents into contiguous, size-balanced shards."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ridelog.llm import queries
from ridelog.llm.sharding import assign_shards, shard_documents, write_shards
from ridelog.sources.datasets import read_dataset
from tests.llm.corpus import EDGE_CASE_ROWS, assert_preserves_input_columns, stored


def brute_force(sizes: list[int], num_shards: int) -> list[tuple[int, int]]:
    assignments = []
    row_counts = Counter()
    offset = 0
    total = sum(sizes)
    for size in sizes:
        shard = min((2 * offset + size) * num_shards // (2 * total), num_shards - 1)
        assignments.append((shard, row_counts[shard]))
        row_counts[shard] += 1
        offset += size
    return assignments


def test_query_matches_brute_force_and_is_balanced(spark, tables):
    docs = sorted(read_dataset(spark, tables, queries.DOCUMENTS).collect())
    sizes = [len(doc.text.encode()) + 16 for doc in docs]
    rows = sorted(queries.document_shards(spark, tables).collect())
    assert rows == [
        (doc.doc_id, size, zlib.crc32(doc.text.encode()), "bytes", *assignment, None)
        for doc, size, assignment in zip(docs, sizes, brute_force(sizes, 40))
    ]
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(40)
    ]
    assert all(
        abs(shard_size - sum(sizes) / 40) <= max(sizes) for shard_size in shard_sizes
    )


def test_large_sizes_across_partitions_do_not_overflow(spark, no_broadcast):
    df = (
        spark.range(25_000)
        .select("id", (F.col("id") % 97 * 10**12).alias("bytes"))
        .repartition(4)
    )
    result = (
        assign_shards(df, 1000, "bytes", ["id"]).toArrow().sort_by("id").to_pydict()
    )
    assert list(zip(result["shard"], result["slot"])) == brute_force(
        result["bytes"], 1000
    )


def test_shard_files_preserve_input_order(spark, tmp_path):
    # Later files are larger, which makes Spark read them first.
    docs_df = spark.range(0, 200, 1, 5).select(
        (-F.col("id")).alias("doc_id"), F.expr("repeat(md5(string(id)), id) text")
    )
    write_shards(shard_documents(stored(docs_df), 4), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert len(files) == 4
    assert [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(0, -200, -1))


def test_edge_case_rows(awkward):
    rows = sorted(
        shard_documents(awkward, 40, ["doc_id"]).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=lambda doc_id: doc_id or 0
    )
    sizes = [len((row.text or "").encode()) + 16 for row in rows]
    assert [(row.shard, row.slot) for row in rows] == brute_force(sizes, 40)
    assert_preserves_input_columns(rows, "shard", "slot")


def test_empty_input_and_null_or_negative_sizes(spark, no_documents):
    assert shard_documents(no_documents, 3).collect() == []
    invalid_sizes_df = spark.createDataFrame([(1, None), (2, -5)], "id int, size int")
    assert sorted(assign_shards(invalid_sizes_df, 3, "size", ["id"]).collect()) == [
        (1, None, 0, 0),
        (2, -5, 0, 1),
    ]
