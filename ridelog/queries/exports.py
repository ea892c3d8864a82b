"""Queries over the archive of raw CSV lines."""

from pyspark.sql import DataFrame, SparkSession

from ridelog.schema import RIDE_COLUMNS
from ridelog.sources.datasets import CSV_LINES, read_dataset
from ridelog.sources.exports import (
    normalize_archived_lines,
    check_headers,
    parse_lines,
    ragged_lines,
)

_LINES_CTE = """
lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS cells
    FROM (SELECT * REPLACE (if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) AS line_text)
        FROM ride_csv_lines)
    WHERE trim(line_text, ' ') <> ''),
headers AS (
    SELECT file_id, line_text AS header_text, coalesce([lower(cell) FOR cell IN cells], []) AS column_names
    FROM (SELECT DISTINCT file_id FROM ride_csv_lines) LEFT JOIN (FROM lines WHERE is_header) USING (file_id)),
files AS (
    SELECT *, [name FOR name IN column_names IF len([1 FOR other IN column_names IF other = name]) = 1] AS sole_names
    FROM headers),
checked AS (
    SELECT *, [name FOR name IN ['data_inicio', 'categoria', 'distancia', 'proposito']
        IF NOT list_contains(sole_names, name)] AS missing_names
    FROM files),
records AS (SELECT * FROM lines JOIN checked USING (file_id) WHERE NOT is_header)"""


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's lowercased column names, missing required columns and record count."""
    headers_df = check_headers(_read_archived_lines(spark, data_dir))
    return headers_df.select(
        "file_id", "column_names", "missing_names", "accepted", "record_count"
    )


REQUIRED_COLUMNS_CHECK_SQL = f"""
WITH {_LINES_CTE}
SELECT file_id, column_names, missing_names, len(missing_names) = 0 AS accepted,
    (SELECT count(*) FROM records WHERE records.file_id = checked.file_id) AS record_count
FROM checked"""


def csv_ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV lines that have too few or too many fields, or that repeat their file's header."""
    return ragged_lines(_read_archived_lines(spark, data_dir))


CSV_RAGGED_LINES_SQL = f"""
WITH {_LINES_CTE}
SELECT file_id, line_no,
    CASE WHEN line_text = header_text THEN 'repeated_header'
        WHEN len(cells) < len(column_names) THEN 'short'
        WHEN len(cells) > len(column_names) THEN 'long' END AS problem,
    len(column_names)::INTEGER AS header_cells, len(cells)::INTEGER AS line_cells, line_text
FROM records WHERE problem IS NOT NULL"""


def archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw rides from all archived files with valid headers, to rebuild bronze without the source files."""
    return parse_lines(_read_archived_lines(spark, data_dir)).rows.select(*RIDE_COLUMNS)


_CELL_PROJECTIONS = ",\n    ".join(
    f"CASE WHEN list_contains(sole_names, '{name}') THEN nullif(cells[list_position(column_names, '{name}')], '') END"
    f" AS {name}"
    for name in RIDE_COLUMNS
)

ARCHIVED_RECORDS_SQL = f"""
WITH {_LINES_CTE}
SELECT {_CELL_PROJECTIONS}
FROM records WHERE len(missing_names) = 0 AND regexp_matches(line_text, '[^\\x00-\\x20]')"""


def _read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_archived_lines(read_dataset(spark, data_dir, CSV_LINES))
