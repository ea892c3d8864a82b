"""File exports that are not registered in the catalog."""

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, location: str, mode: str = "overwrite") -> None:
    """Write ``df`` to a Parquet directory, overwriting any existing data by default."""
    df.write.parquet(location, mode=mode)
