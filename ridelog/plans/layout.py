"""Table names, locations and partitioning for the job."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelog.functions.text import column_named
from ridelog.schema import DAY, GOLD_SCHEMA, RIDE_SCHEMA, SILVER_SCHEMA
from ridelog.scratch import ensure_checkpoint_dir, generate_unique_name
from ridelog.sinks.catalog import create_database
from ridelog.sources.tables import read_table
from ridelog.table import Table


@dataclass(frozen=True)
class Layout:
    """Names and locations of the bronze, silver, gold and auxiliary tables.

    Attributes:
        database: Database that contains the tables.
        root: Root directory, with one subdirectory per table.
        names: Table name overrides by role, such as ``{"gold": "rides_per_day"}``.
        locations: Table location overrides by role.
        compact_gold: Keep gold unpartitioned. It has one row per day, so partitioning by day writes one file per row.
    """

    database: str
    root: str
    names: Mapping[str, str] = field(default_factory=dict)
    locations: Mapping[str, str] = field(default_factory=dict)
    compact_gold: bool = False

    @property
    def bronze(self) -> Table:
        """The latest batch, as raw strings."""
        return self.table("bronze", base_schema=RIDE_SCHEMA)

    @property
    def silver(self) -> Table:
        """All cleaned rides, partitioned by day."""
        return self.table("silver", [DAY], SILVER_SCHEMA)

    @property
    def gold(self) -> Table:
        """The daily summary."""
        return self.table("gold", [] if self.compact_gold else [DAY], GOLD_SCHEMA)

    @property
    def refused_files(self) -> Table:
        """Files from the latest CSV batch that were rejected for missing a required column."""
        return self.table("refused_files")

    @property
    def quarantine(self) -> Table:
        """Rows from the latest batch that were rejected by strict cleaning."""
        return self.table("quarantine")

    @property
    def held_rides(self) -> Table:
        """Incoming rides for the days blocked by the shrink guard."""
        return self.table("held_rides", ["batch_no", DAY])

    @property
    def archive(self) -> Table:
        """Rides from expired silver partitions."""
        return self.table("archive", [DAY], SILVER_SCHEMA)

    @property
    def merged_rides(self) -> Table:
        """Log of all late-arriving ride messages merged into silver, with each message's day key."""
        return self.table("merged_rides")

    @property
    def delivered_days(self) -> Table:
        """Days written by each batch that can still be rolled back."""
        return self.table("delivered_days", ["batch_no"])

    @property
    def replaced_rides(self) -> Table:
        """Rollback backups of overwritten rides, partitioned by their source batch and day."""
        return self.table("replaced_rides", ["batch_no", DAY])

    @property
    def gold_history(self) -> Table:
        """Full version history of the daily summary."""
        return self.table("gold_history", ["from_run"])

    @property
    def audit(self) -> Table:
        """Row counts for each numbered run."""
        return self.table("audit", ["run_no", "layer"])

    @property
    def layers(self) -> dict[str, Table]:
        """The bronze, silver and gold tables, keyed by layer name."""
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    def table(
        self,
        role: str,
        partition_by: Sequence[str] = (),
        base_schema: StructType | None = None,
    ) -> Table:
        """Return the table definition for a role, applying any name or location override."""
        name = self.names.get(role, role)
        location = self.locations.get(role, f"{self.root.rstrip('/')}/{name}")
        return Table(
            f"{self.database}.{name}",
            absolute_location(location),
            tuple(partition_by),
            base_schema,
        )

    def create_database(self, spark: SparkSession) -> None:
        """Create the layout's database if it does not exist."""
        create_database(spark, self.database, absolute_location(self.root))


def absolute_location(location: str) -> str:
    """Resolve a relative path against the working directory. The catalog would use the warehouse directory instead."""
    return location if urlparse(location).scheme else os.path.abspath(location)


def create_scratch_layout(spark: SparkSession, compact_gold: bool = False) -> Layout:
    """Create an empty layout with its own database under the session's checkpoint directory."""
    name = generate_unique_name()
    layout = Layout(
        name, f"{ensure_checkpoint_dir(spark)}/{name}", compact_gold=compact_gold
    )
    layout.create_database(spark)
    return layout


def read_gold(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read gold with the day column first. A partitioned table would otherwise list it last."""
    gold_df = read_table(spark, layout.gold)
    return gold_df.select(DAY, *map(column_named, gold_df.drop(DAY).columns))


def read_layers(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Read bronze, silver and gold into DataFrames keyed by layer name."""
    bronze_df = read_table(spark, layout.bronze)
    silver_df = read_table(spark, layout.silver)
    return {"bronze": bronze_df, "silver": silver_df, "gold": read_gold(spark, layout)}
