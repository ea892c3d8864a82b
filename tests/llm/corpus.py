"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog.scratch import new_scratch_path

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

LONG_TEXT = " ".join(f"w{i % 977}x{i % 13}" for i in range(300_000))

# Covers nulls in every column, empty, blank and very long texts, ties and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n\r ", "en", None),
    (4, "The same short text\nwith a second line", "en", "web"),
    (4, "The same short text\nwith a second line", "en", "web"),
    (5, "The same short text\nwith a second line", "de", "books"),
    (None, "A text without an id\nwith a second line", "en", "web"),
    (None, None, None, None),
    (6, LONG_TEXT, "en", "books"),
    (7, "Größe, ÉTÉ — 日本語 😀\u00a0x\x00y", "de", "web"),
    (8, "12345 !!! 67890", "de", "web"),
]

# Names that the operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "file",
        "index",
        "path",
        "id",
        "size",
        "rank",
        "offset",
        "score",
        "shard",
        "slot",
        "position",
        "lines",
    ),
    *(
        "best",
        "fingerprint",
        "starts",
        "spans",
        "n_words",
        "N_LINES",
        "host",
        "part",
        "label",
        "dropped",
        "positions",
    ),
    *("_metadata", "_salt", "_hash", "_range", "_tie", "odd.`name"),
)


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from tuples. Fields after the text are optional and default to null."""
    padded = [(*row, *[None] * (4 - len(row))) for row in rows]
    return stored(
        spark.createDataFrame(padded, DOCUMENT_SCHEMA).repartition(partitions)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with an extra column for each of the ``CONFLICTING_COLUMN_NAMES``."""
    return stored(
        with_conflicting_columns(
            spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
        ).coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def stored(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 500) -> str:
    return " ".join(f"word{rng.randrange(vocab_size)}" for _ in range(num_words))


def assert_preserves_input_columns(rows: list, *output_columns: str) -> None:
    """Assert that every conflicting input column is unchanged, unless an output column replaces it."""
    preserved_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name.lower() not in output_columns
    ]
    assert rows and all(
        row[name] == "own" for row in rows for name in preserved_columns
    )
    assert len(rows[0].__fields__) == len({name.lower() for name in rows[0].__fields__})


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
