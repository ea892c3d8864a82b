"""Readers for CSV exports whose headers vary from file to file.

Spark's CSV reader applies one header to all files by position, but exports differ in column order, letter case and
optional columns. This module validates the headers first, reads cells by position, then joins with the headers to map
each cell to its column name. Large files are still split across tasks.

The same rules apply to file and line input. A leading byte order mark is stripped. The header is the first line with a
non-space character, at any offset in the file. Later lines are skipped if they have only spaces and control characters.

Several functions take ``lines``: a DataFrame of ``file_id``, ``line_no`` (any sort key for the lines within a file) and
``line_text``.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelog.functions.cells import cell_count, parse_header_names, unique_index_of
from ridelog.functions.text import column_named, is_blank
from ridelog.operators.skew import LookupJoin
from ridelog.schema import REQUIRED_COLUMNS, RIDE_COLUMNS
from ridelog.scratch import Materialized, materialize
from ridelog.session import get_scan_settings, settings
from ridelog.sources.files import CSV_DIALECT
from ridelog.sources.literals import create_literal_df

# Spark's CSV reader skips lines that contain only spaces and control characters.
_VISIBLE_CHARACTER = r"[^\x00-\x20]"

# Files above this size each get a task that reads only the header. Smaller files are fully scanned, many per task.
HEADER_PEEK_THRESHOLD_BYTES = 8 * 1024**2
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

_MAX_REPORTED_REJECTIONS = 10

ExportNamer = Callable[[Column], Column]


@dataclass(frozen=True)
class CsvDelivery:
    """The result of reading a set of export files and validating their headers.

    Attributes:
        rows: Records from the accepted files: the seven ride columns followed by any extra columns, all as strings.
        refused: ``file_id``, ``column_names`` and ``missing_names`` of each file missing a required column.
    """

    rows: DataFrame
    refused: DataFrame
    accepted_files: int
    refused_files: int

    def by_export(self, export_namer: ExportNamer | None) -> "CsvDelivery":
        """Deduplicate rejections by export name, for exports split into several files that each have a header."""
        if not (export_namer and self.refused_files):
            return self
        rejected_exports = materialize(
            self.refused.withColumn(
                "file_id", export_namer(F.col("file_id"))
            ).distinct()
        )
        return replace(
            self, refused=rejected_exports.rows, refused_files=rejected_exports.count
        )

    def describe_refusals(self) -> str:
        """Format a log or error message with the rejected file count and the first few files' missing columns."""
        sample_files = self.refused.orderBy("file_id").take(_MAX_REPORTED_REJECTIONS)
        details = "".join(
            f"\n  {file.file_id} lacks {', '.join(file.missing_names)}"
            for file in sample_files
        )
        return f"{self.refused_files} file(s) refused{details}"


def read_exports(
    spark: SparkSession, location: str, peek_above: int = HEADER_PEEK_THRESHOLD_BYTES
) -> CsvDelivery:
    """Read one export file, or a directory of them recursively. Fails fast if the location does not exist."""
    with settings(spark, get_scan_settings(spark)):
        lines = _get_header_candidates(
            spark.read.text(location, recursiveFileLookup=True), peek_above
        )
        in_later_split = F.col("accepted") & (F.col("header_line_no.split_start") > 0)
        headers = _materialize_headers(
            lines, deep=F.collect_list(F.when(in_later_split, F.col("file_id")))
        )
        schema = _build_positional_schema(headers)
        offset_header_files = headers.metrics["deep"]
        records = _read_cells(spark, location, schema, skip_header=True)
        if offset_header_files:
            # Spark only skips a header in a file's first split, so read these files in full and remove it explicitly.
            header = F.from_csv("header_text", schema.toDDL(), CSV_DIALECT).alias(
                "record"
            )
            header_df = (
                headers.rows.filter(in_later_split)
                .select("file_id", header)
                .select("file_id", F.array("record.*"))
            )
            raw_df = _read_cells(spark, location, schema, skip_header=False).filter(
                F.col("file_id").isin(offset_header_files)
            )
            records = records.filter(~F.col("file_id").isin(offset_header_files)).union(
                raw_df.exceptAll(header_df)
            )
    return _build_delivery(records, headers)


def normalize_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Strip each archived file's leading byte order mark, as the file reader does. Expects a 1-based ``line_no``."""
    text = F.col("line_text")
    has_bom = (F.col("line_no") == 1) & text.startswith("\N{BYTE ORDER MARK}")
    return archive_df.withColumn(
        "line_text", F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)
    )


def inspect_exports(
    spark: SparkSession, location: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``check_headers`` or ``ragged_lines`` to export files. Runs eagerly, while line numbers are stable."""
    with settings(spark, get_scan_settings(spark)):
        text_df = spark.read.text(location, recursiveFileLookup=True)
        return materialize(check(number_lines(with_file_metadata(text_df)))).rows


def parse_lines(lines: DataFrame) -> CsvDelivery:
    """Parse exports from a DataFrame of lines, such as a line archive or a streaming micro-batch."""
    headers = _materialize_headers(lines)
    header_lines = headers.narrow(lambda df: df.select("file_id", "header_line_no"))
    record = F.from_csv(
        "line_text", _build_positional_schema(headers).toDDL(), CSV_DIALECT
    )
    non_blank_df = lines.filter(F.col("line_text").rlike(_VISIBLE_CHARACTER))
    records = _select_data_lines(non_blank_df, header_lines).select(
        "file_id", record.alias("record")
    )
    return _build_delivery(
        records.select("file_id", F.array("record.*").alias("cells")), headers
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and input split offset to each line of a batch or streaming text scan."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of ``with_file_metadata``. It is stable as long as input splits do not change."""
    line_no = F.struct("split_start", F.monotonically_increasing_id().alias("row"))
    return text_df.select("file_id", line_no.alias("line_no"), "line_text")


def check_headers(
    lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return one row per file with its header (the first non-blank line), missing required columns and record count."""
    is_non_blank = ~is_blank("line_text")
    files_df = lines.groupBy("file_id").agg(
        F.min(F.when(is_non_blank, F.struct("line_no", "line_text"))).alias("header"),
        F.greatest(F.count_if(is_non_blank) - 1, F.lit(0)).alias("record_count"),
    )
    missing = F.filter(
        F.lit(list(required)),
        lambda name: unique_index_of(F.col("column_names"), name).isNull(),
    )
    return (
        files_df.select(
            "file_id",
            F.col("header.line_no").alias("header_line_no"),
            F.col("header.line_text").alias("header_text"),
            F.coalesce(parse_header_names("header.line_text"), F.array()).alias(
                "column_names"
            ),
            "record_count",
        )
        .withColumn("missing_names", missing)
        .withColumn("accepted", F.size("missing_names") == 0)
    )


def ragged_lines(lines: DataFrame) -> DataFrame:
    """Return lines that would be padded (``short``), truncated (``long``) or loaded as data (``repeated_header``)."""
    headers = check_headers(lines).select(
        "file_id",
        "header_line_no",
        "header_text",
        cell_count("header_text").alias("header_cells"),
    )
    problem = (
        F.when(F.col("line_text") == F.col("header_text"), "repeated_header")
        .when(F.col("line_cells") < F.col("header_cells"), "short")
        .when(F.col("line_cells") > F.col("header_cells"), "long")
    )
    return (
        _select_data_lines(lines, materialize(headers))
        .withColumn("line_cells", cell_count("line_text"))
        .filter(
            (F.col("line_cells") != F.col("header_cells"))
            | (F.col("line_text") == F.col("header_text"))
        )
        .select(
            "file_id",
            "line_no",
            problem.alias("problem"),
            "header_cells",
            "line_cells",
            "line_text",
        )
    )


def _get_header_candidates(text_df: DataFrame, peek_above: int) -> DataFrame:
    """Return each file's candidate header lines: the first line of a large file if non-blank, otherwise all lines."""
    spark = text_df.sparkSession
    is_large = F.col("_metadata.file_size") > peek_above
    first_lines = _read_first_lines(with_file_metadata(text_df.filter(is_large)))
    headers = {
        file_id: line for file_id, line in first_lines.items() if line.strip(" ")
    }
    scan_df = text_df.filter(
        ~is_large
        | F.col("_metadata.file_path").isin(sorted(first_lines.keys() - headers.keys()))
    )
    lines = number_lines(with_file_metadata(scan_df))
    header_rows = [
        (file_id, {"split_start": 0, "row": 0}, line)
        for file_id, line in headers.items()
    ]
    return (
        lines.union(create_literal_df(spark, header_rows, lines.schema))
        if header_rows
        else lines
    )


def _read_first_lines(text_df: DataFrame) -> dict[str, str]:
    """Collect the first line of each file without reading the rest.

    The result has one entry per file, so it scales with the file listing that Spark already holds on the driver.
    """
    # limit(1) stops every task after one row but returns only one of them. An observation before it captures them all.
    observation = Observation()
    first_lines = F.map_from_entries(F.collect_set(F.struct("file_id", "line_text")))
    with settings(text_df.sparkSession, _TASK_PER_FILE_SETTINGS):
        if not text_df.rdd.getNumPartitions():
            return {}
        text_df.observe(observation, F.to_json(first_lines).alias("lines")).limit(
            1
        ).write.save(format="noop", mode="append")
    return json.loads(observation.get["lines"])


def _read_cells(
    spark: SparkSession, location: str, schema: StructType, skip_header: bool
) -> DataFrame:
    records = spark.read.csv(
        location, schema, header=skip_header, recursiveFileLookup=True, **CSV_DIALECT
    )
    cells = F.array(*map(column_named, records.columns)).alias("cells")
    return records.select(
        records.metadataColumn("_metadata")["file_path"].alias("file_id"), cells
    )


def _select_data_lines(lines: DataFrame, headers: Materialized) -> DataFrame:
    non_blank_df = lines.filter(~is_blank("line_text"))
    return _join_by_file(non_blank_df, headers).filter(
        F.col("line_no") > F.col("header_line_no")
    )


def _join_by_file(df: DataFrame, file_lookup: Materialized) -> DataFrame:
    """Join a per-file lookup on ``file_id``.

    Spark already holds the full file listing in memory, so broadcast lookups of up to about two million files to avoid
    shuffling the file contents.
    """
    return LookupJoin(df, ["file_id"]).join(file_lookup, limit_factor=16)


def _materialize_headers(lines: DataFrame, **metrics: Column) -> Materialized:
    """Materialize each file's header, with metrics for the number of accepted files and their distinct ``layouts``."""
    layouts = F.collect_set(F.when(F.col("accepted"), F.col("column_names")))
    headers = check_headers(lines).drop("record_count")
    return materialize(
        headers, layouts=layouts, accepted=F.count_if("accepted"), **metrics
    )


def _build_positional_schema(headers: Materialized) -> StructType:
    """Build a schema with one string column per cell of the widest accepted header.

    Names do not affect parsing, but Spark warns about every header mismatch, so header names are reused where possible.
    """
    names = max(sorted(headers.metrics["layouts"]), key=len, default=[""])
    field_names = [
        name if name.isidentifier() and names.count(name) == 1 else str(i)
        for i, name in enumerate(names)
    ]
    return StructType([StructField(name, StringType()) for name in field_names])


def _build_delivery(records: DataFrame, headers: Materialized) -> CsvDelivery:
    """Build a ``CsvDelivery`` by mapping each record's positional ``cells`` to the column names in its file header."""
    unambiguous_names = {
        name
        for layout in headers.metrics["layouts"]
        for name in layout
        if layout.count(name) == 1
    }
    names = [*RIDE_COLUMNS, *sorted(unambiguous_names - {"", *RIDE_COLUMNS})]
    positions = F.transform(
        F.lit(names), lambda name: unique_index_of(F.col("column_names"), name)
    ).alias("positions")
    position_lookup = replace(
        headers,
        rows=headers.rows.filter("accepted").select("file_id", positions),
        size_bytes=headers.size_bytes + headers.count * len(names) * 8,
    )
    accepted_df = _join_by_file(records, position_lookup).select(
        *[
            F.get("cells", F.col("positions")[index]).alias(name)
            for index, name in enumerate(names)
        ]
    )
    rejected_df = headers.rows.filter(~F.col("accepted")).select(
        "file_id", "column_names", "missing_names"
    )
    return CsvDelivery(
        accepted_df,
        rejected_df,
        headers.metrics["accepted"],
        headers.count - headers.metrics["accepted"],
    )
