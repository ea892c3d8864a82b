"""Incremental line-level deduplication across documents.

The hashes of all lines seen so far are stored as sorted *runs* in levels, as in an LSM tree. Each new batch is
anti-joined against every run with a sort-merge join, and the remaining hashes are written as a level 0 run. When a
level reaches ``fan_in`` runs, they are compacted into one run at the next level, so the run count grows logarithmically
with the batch count. All runs share the same bucketing and sort order, so only the new batch's hashes are shuffled.

A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are compared by 128-bit hash.
"""

import re
import secrets
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelog import filesystem
from ridelog.errors import ValidationError
from ridelog.llm.batches import map_text_batches, build_list_array
from ridelog.llm.rows import (
    ADDRESS_COLUMNS,
    field,
    pack_with_address,
    replace_field,
    unpack,
)
from ridelog.operators.skew import join_on_unique_keys
from ridelog.scratch import (
    materialize_as_parquet,
    new_scratch_path,
    generate_unique_name,
)
from ridelog.session import settings, get_shuffle_partitions

_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high bigint, low bigint, owner bigint"
_MAX_ID = 2**63 - 1
# Lets Spark use the sort order of each bucket file instead of re-sorting it.
_SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class Run(NamedTuple):
    """A sorted run of the line hashes first seen in batches ``first`` to ``last``, each with its ``owner`` document id."""

    first: int
    last: int
    level: int
    buckets: int
    attempt: int

    @property
    def name(self) -> str:
        return "batches-{}-{}-level-{}-buckets-{}-attempt-{}".format(*self)


class LineIndex:
    """A line hash index on shared storage. Runs are discovered by directory name, so a later session can resume.

    Only one job may write to an index at a time. A run becomes visible once its write is committed. Incomplete and
    superseded runs are ignored but not deleted; ``runs`` lists the active ones.

    Args:
        buckets: Number of buckets per run. Defaults to the session's shuffle partitions. Ignored for an existing index.
        fan_in: Number of runs at one level that are compacted into a single run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = filesystem.qualify_path(spark, folder)
        self._fan_in = fan_in
        self._buckets = next(
            (run.buckets for run in self.runs()),
            buckets or get_shuffle_partitions(spark),
        )

    def runs(self) -> list[Run]:
        """Return the committed runs that compaction has not superseded, oldest first."""
        success_markers = filesystem.glob_paths(
            self._spark, self._folder, "batches-*/_SUCCESS"
        )
        committed_runs = [
            Run(*map(int, re.findall(r"\d+", marker.split("/")[-2])))
            for marker in success_markers
        ]
        active_runs = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(
        self,
        docs: DataFrame,
        batch_no: int,
        min_length: int = 10,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Index a batch and deduplicate it like ``drop_repeated_lines``, also dropping lines seen in earlier batches.

        Batch numbers must be non-negative and increasing. Retrying the latest batch, e.g. after a crash, is
        idempotent and returns the same rows.
        """
        packed_df = pack_with_address(docs)
        line_hashes_df = _hash_lines(packed_df, min_length, id_col, text_col)
        return _drop_duplicate_lines(
            packed_df, line_hashes_df, self.admit(line_hashes_df, batch_no), text_col
        )

    def admit(self, line_hashes_df: DataFrame, batch_no: int) -> DataFrame:
        """Write and return the batch's run: the hashes absent from earlier runs, each with its minimum ``owner``."""
        runs = self.runs()
        if runs and runs[-1].first == runs[-1].last == batch_no:
            return self._read(runs[-1])
        if batch_no <= max((run.last for run in runs), default=-1):
            raise ValidationError(
                f"batch {batch_no} does not follow the batches that the index holds"
            )
        self._compact()
        # With map-side aggregation, even a very frequent line is shuffled only once per task.
        owners_df = (
            line_hashes_df.groupBy(*_HASH_COLUMNS)
            .agg(F.min("owner").alias("owner"))
            .repartition(self._buckets, *_HASH_COLUMNS)
        )
        for run in self.runs():
            owners_df = owners_df.join(
                self._read_sorted(run).hint("merge"), _HASH_COLUMNS, "left_anti"
            )
        return self._read(self._write(owners_df, batch_no, batch_no, level=0))

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self._fan_in :]) == self._fan_in
            and latest_runs[0].level == latest_runs[-1].level
        ):
            merged_df = self._read(*latest_runs).repartition(
                self._buckets, *_HASH_COLUMNS
            )
            self._write(
                merged_df,
                latest_runs[0].first,
                latest_runs[-1].last,
                latest_runs[0].level + 1,
            )

    def _write(
        self, hashes_df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> Run:
        # Bucketing requires a catalog table. The tables are external, so dropping one preserves its files.
        run = Run(first_batch, last_batch, level, self._buckets, secrets.randbits(48))
        table = generate_unique_name()
        writer = (
            hashes_df.write.format("parquet")
            .bucketBy(run.buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
        )
        with settings(self._spark, _SORTED_SCAN_CONF):
            writer.saveAsTable(table, path=f"{self._folder}/{run.name}")
        self._spark.sql(f"DROP TABLE {table}")
        return run

    def _read(self, *runs: Run) -> DataFrame:
        return self._spark.read.schema(_RUN_SCHEMA).parquet(
            *[f"{self._folder}/{run.name}" for run in runs]
        )

    def _read_sorted(self, run: Run) -> DataFrame:
        table = generate_unique_name()
        keys = ", ".join(_HASH_COLUMNS)
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet OPTIONS (path :folder)"
            f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {run.buckets} BUCKETS",
            args={"folder": f"{self._folder}/{run.name}"},
        )
        hashes_df = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return hashes_df


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 10,
    batches: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines whose key has at least ``min_length`` code points and appears in a document with a smaller integer id.

    The corpus is added to a new ``LineIndex`` in about ``batches`` id ranges; batching does not affect the result.
    Texts are split and rejoined on line feeds. ``n_lines`` and ``n_dropped`` are added or replaced. No rows are dropped.

    The document that owns a key keeps every occurrence of it. A null text counts as one empty line and is returned as
    an empty string. Rows that share an id are treated as one document, as are all rows with a null id, which sorts last.
    """
    packed_df = pack_with_address(docs)
    line_hashes_df = _hash_lines(packed_df, min_length, id_col, text_col)
    owner = F.col("owner")
    probabilities = [i / batches for i in range(batches)]
    quantiles = (
        line_hashes_df.agg(F.percentile_approx(owner, probabilities, 1000)).first()[0]
        or []
    )
    id_bounds = [
        -_MAX_ID - 1,
        *sorted(set(quantiles[1:]) - {-_MAX_ID - 1}),
        _MAX_ID + 1,
    ]
    index = LineIndex(docs.sparkSession, new_scratch_path(docs.sparkSession))
    run_dfs = [
        index.admit(line_hashes_df.filter(owner.between(start, stop - 1)), batch_no)
        for batch_no, (start, stop) in enumerate(pairwise(id_bounds))
    ]
    return _drop_duplicate_lines(
        packed_df, line_hashes_df, reduce(DataFrame.union, run_dfs), text_col
    )


def _hash_lines(
    packed_df: DataFrame, min_length: int, id_col: str, text_col: str
) -> DataFrame:
    """Materialize the row address, document id, line number and hash of each line whose key meets ``min_length``."""
    schema = "lines array<struct<number: int, high: bigint, low: bigint>>"
    owner = F.coalesce(field(id_col).cast("long"), F.lit(_MAX_ID)).alias("owner")
    hashed_df = packed_df.select(
        *ADDRESS_COLUMNS,
        owner,
        map_text_batches(
            field(text_col), schema, partial(_hash_line_batch, min_length)
        ),
    )
    return materialize_as_parquet(
        hashed_df.select(*ADDRESS_COLUMNS, "owner", F.inline("lines"))
    ).rows


def _hash_line_batch(min_length: int, texts: pa.Array) -> list[pa.Array]:
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    doc_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
    key_bytes = (
        keys.take(eligible_indices)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    high, low = (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<i8")
        .reshape(-1, 2)
        .T
    )
    line_numbers = eligible_indices - lines.offsets.to_numpy()[doc_indices]
    return [
        build_list_array(
            doc_indices,
            pa.StructArray.from_arrays(
                [line_numbers, high, low], ["number", *_HASH_COLUMNS]
            ),
            len(texts),
        )
    ]


def _drop_duplicate_lines(
    packed_df: DataFrame, line_hashes_df: DataFrame, owners_df: DataFrame, text_col: str
) -> DataFrame:
    """Rebuild each text without the hashed lines that its document does not own according to ``owners_df``."""
    # Including the document id in the join key avoids skew from very frequent lines.
    duplicates_df = line_hashes_df.join(
        owners_df.hint("merge"), [*_HASH_COLUMNS, "owner"], "left_anti"
    )
    dropped_lines = materialize_as_parquet(
        duplicates_df.groupBy(*ADDRESS_COLUMNS).agg(
            F.collect_list("number").alias("dropped")
        )
    )
    text = F.coalesce(field(text_col), F.lit(""))
    dropped_indices = F.coalesce("dropped", F.array())
    split_df = join_on_unique_keys(
        packed_df, dropped_lines, ADDRESS_COLUMNS, "left"
    ).withColumn("lines", F.split(text, "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_indices
    )
    rebuilt_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    with_counts_df = split_df.withColumns(
        {
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.size(dropped_indices).cast("long"),
        }
    )
    deduplicated_text = F.when(F.col("n_dropped") > 0, rebuilt_text).otherwise(text)
    return unpack(
        replace_field(with_counts_df, text_col, deduplicated_text),
        "n_lines",
        "n_dropped",
    )
