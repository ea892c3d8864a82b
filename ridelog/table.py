"""Metadata that identifies and locates a stored table."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from ridelog.errors import ValidationError


@dataclass(frozen=True)
class Table:
    """An external Parquet table.

    Attributes:
        name: The table name in the catalog, usually ``database.table``.
        location: The absolute path or URI of the table directory.
        partition_by: The partition columns.
        base_schema: The fallback schema used when the table is read by location and has no data files.
    """

    name: str
    location: str
    partition_by: tuple[str, ...] = ()
    base_schema: StructType | None = None

    def require_partitioning(self, *columns: str) -> None:
        """Raise a ``ValidationError`` unless the table is partitioned by exactly these columns."""
        if self.partition_by != columns:
            raise ValidationError(f"{self.name} must be partitioned by {list(columns)}")
