"""Tests for the corpus pipeline stages, from raw documents to shards."""

import random
from itertools import count

import pytest

import corpus_pipeline
from ridelog.llm import queries
from ridelog.llm.mixing import mix_documents
from ridelog.sources.datasets import read_dataset
from tests.llm.corpus import assert_preserves_input_columns, documents, stored
from tests.llm.test_language import sentence


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng, ids = random.Random(11), count()

    def make_row(text, lang="aa") -> tuple:
        return next(ids), text, lang, rng.choice(["books", "news", "web"])

    clean_rows = [
        make_row(sentence(rng, lang, 600), lang) for lang in ["aa", "bb"] * 30
    ]
    benchmark_text = sentence(rng, "aa", 12)
    bad_rows = [
        make_row("404 !!!"),
        make_row(None),
        make_row(clean_rows[0][1]),
        make_row(f"{clean_rows[2][1]} ka"),
    ]
    bad_rows.append(make_row(f"{sentence(rng, 'aa', 50)} {benchmark_text.upper()}."))
    documents(spark, clean_rows + bad_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sharded_df.columns == [
        *read_dataset(spark, str(tmp_path), queries.DOCUMENTS).columns,
        "shard",
        "slot",
    ]
    rows = sharded_df.orderBy("shard", "slot").collect()
    mixed = mix_documents(
        documents(spark, clean_rows), queries.CURRICULUM, with_position=False
    ).collect()
    assert [row[:4] for row in rows] == mixed and len(set(mixed)) < len(mixed)
    assert {row.shard for row in rows} == set(range(queries.NUM_SHARDS))


@pytest.mark.parametrize("corpus", ["awkward", "no_documents"])
def test_stages_preserve_input_columns(spark, tables, corpus, request):
    input_df = docs_df = request.getfixturevalue(corpus)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, tables))
        assert docs_df.dtypes == input_df.dtypes
    rows = corpus_pipeline.cut_into_shards(spark, docs_df, tables).collect()
    if corpus == "awkward":
        assert_preserves_input_columns(rows, "shard", "slot")
    else:
        assert rows == []
