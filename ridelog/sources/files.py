"""CSV and Parquet readers for any file system that Spark supports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_DIALECT = {"sep": ";", "quote": '"', "escape": '"'}


def read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read semicolon-delimited CSV with a header into string columns. Fails fast if the location does not exist.

    All files must have the same columns in the same order; otherwise use ``ridelog.sources.exports.read_exports``.
    """
    return spark.read.options(header=True, **CSV_DIALECT).csv(location)


def read_parquet(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Fails fast if the location does not exist.

    Pass ``schema`` to skip the schema inference job.
    """
    return spark.read.load(location, format="parquet", schema=schema)
