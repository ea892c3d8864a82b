"""Small DataFrames built from driver-side values, such as run reports and catalog metadata."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of strings, numbers and booleans.

    Unlike ``createDataFrame``, this does not start a Python worker.
    """
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )
