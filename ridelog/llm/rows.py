"""Helpers for passing input columns through an operator.

Operators work on *packed* rows, in which all input columns are nested in a single ``row`` struct, so intermediate
columns cannot collide with them. Results computed on a narrow projection are joined back by row *address*, a unique
surrogate key, so null or duplicate ids never cause incorrect matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.functions.text import quote_name
from ridelog.operators.skew import join_on_unique_keys
from ridelog.scratch import materialize, materialize_as_parquet

ADDRESS_COLUMNS = ("file", "index")


def field(name: str) -> Column:
    """Return an input column from the packed ``row`` struct."""
    return F.col("row").getField(name)


def replace_field(packed_df: DataFrame, name: str, value: Column) -> DataFrame:
    """Replace an input column in the ``row`` struct, preserving its position."""
    return packed_df.withColumn("row", F.col("row").withField(quote_name(name), value))


def pack(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_cols`` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in extra_cols.items()]
    )


def unpack(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append ``result_cols``, which replace any input columns of the same name."""
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *[field(name).alias(name) for name in input_cols], *result_cols
    )


def pack_with_address(rows: DataFrame) -> DataFrame:
    """Pack the rows and add an address that is unique and stable across reads.

    Rows read directly from Parquet use file metadata: the file ``path``, its hash ``file``, and the row ``index``
    within the file. Other rows get ids in their current order and are materialized once to shared storage.
    """
    if _is_parquet_scan(rows):
        metadata = rows.metadataColumn("_metadata")
        packed_df = pack(rows, path=metadata["file_path"], index=metadata["row_index"])
    else:
        packed_df = materialize(
            pack(rows, path=F.lit(""), index=F.monotonically_increasing_id())
        ).rows
    return packed_df.withColumn("file", F.xxhash64("path"))


def drop_by_address(packed_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows whose address appears in ``excluded_df`` and unpack the rest."""
    return unpack(
        join_on_unique_keys(
            packed_df,
            materialize_as_parquet(excluded_df.select(*ADDRESS_COLUMNS)),
            ADDRESS_COLUMNS,
            "left_anti",
        )
    )


def _is_parquet_scan(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().analyzed()
    if rows.is_cached or not plan.deterministic():
        return False
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() == "SubqueryAlias":
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    )
