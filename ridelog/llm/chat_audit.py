"""Compute digests of formatted ChatML conversations to verify that formatting was lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelog.llm import chatml

_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,"
    " rewrites_history boolean"
)
_BATCH_ROWS = 1000


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Return one audit row per ``conv_id`` for the ChatML output of ``format_chats``.

    - ``n_turns`` and ``turns_sha256``: count and hash of the parsed turns, each as role, newline, text, newline.
    - ``loss_chars`` and ``loss_sha256``: code point count and hash of all unescaped text included in the loss mask.
    - ``formatted_chars``: text length in code points, and ``rewrites_history``: whether any part has the flag set.

    Hashing is order-dependent, so the parts of a multipart conversation are streamed through a single task, one batch
    at a time. Single-part conversations are not shuffled.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        rows = (
            {"conv_id": conv_id, **_compute_digests(group)}
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    sorted_parts_df = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted.where("n_parts = 1")
        .mapInArrow(audit_partition, schema)
        .union(sorted_parts_df.mapInArrow(audit_partition, schema))
    )


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        for role, text in chatml.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            stats["n_turns"] += 1
        for span in filter(itemgetter("loss"), part["spans"]):
            text = chatml.unescape(part["text"][span["text_start"] : span["text_end"]])
            loss_hash.update(text.encode())
            stats["loss_chars"] += len(text)
        stats["formatted_chars"] += len(part["text"])
        stats["rewrites_history"] |= part["rewrites_history"]
    return {
        **stats,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
