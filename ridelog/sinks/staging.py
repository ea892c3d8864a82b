"""Staging directories where a change is fully written before the target table is modified.

They are created next to the table, in ``<location>.staged``, so that files can be published with a rename. Empty marker
directories track the progress of a change, which lets a later run resume an interrupted one.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ridelog import filesystem
from ridelog.scratch import generate_unique_name
from ridelog.table import Table


@dataclass(frozen=True)
class Staging:
    """The staging directory for a single change to a table."""

    spark: SparkSession
    table: Table
    name: str

    @classmethod
    def new(cls, spark: SparkSession, table: Table, change_type: str) -> "Staging":
        """Return a staging directory with a name unique to this attempt."""
        return cls(spark, table, f"{change_type}-{generate_unique_name()}")

    @classmethod
    def marked(
        cls, spark: SparkSession, table: Table, change_type: str, step: str
    ) -> list["Staging"]:
        """List the staged changes of the given type that have a marker for ``step``."""
        markers = filesystem.glob_paths(
            spark, _get_staging_root(table), f"{change_type}-*/_{step}"
        )
        return [cls(spark, table, marker.split("/")[-2]) for marker in markers]

    @property
    def folder(self) -> str:
        return f"{_get_staging_root(self.table)}/{self.name}"

    @property
    def rows(self) -> str:
        """The directory for the staged data files."""
        return f"{self.folder}/rows"

    def mark(self, step: str) -> None:
        """Create a marker recording that the change has reached ``step``."""
        filesystem.make_directory(self.spark, f"{self.folder}/_{step}")

    def advance(self, step: str, next_step: str) -> None:
        """Replace the ``step`` marker with the ``next_step`` marker in a single rename."""
        filesystem.move(
            self.spark, f"{self.folder}/_{step}", f"{self.folder}/_{next_step}"
        )

    def has(self, step: str) -> bool:
        """Return whether the marker for ``step`` exists."""
        return filesystem.exists(self.spark, f"{self.folder}/_{step}")

    def publish(self) -> None:
        """Move any remaining staged data files into the corresponding table partitions."""
        depth = len(self.table.partition_by)
        for path in filesystem.glob_paths(
            self.spark, self.rows, "*=*/" * depth + "part-*"
        ):
            filesystem.move(
                self.spark,
                path,
                "/".join([self.table.location, *path.split("/")[-depth - 1 :]]),
            )
        self.spark.catalog.refreshTable(self.table.name)


def _get_staging_root(table: Table) -> str:
    return f"{table.location.rstrip('/')}.staged"
