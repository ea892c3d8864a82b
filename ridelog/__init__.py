"""PySpark pipelines for loading ride exports into bronze, silver and gold tables and analysing them."""

import sys

from pyspark import cloudpickle

from ridelog.errors import (
    ProcessingError,
    StageError,
    TableExistsError,
    UnknownStageError,
    ValidationError,
)
from ridelog.operators.cleaning import clean_rides
from ridelog.operators.summary import daily_summary
from ridelog.plans.job import ExtraLayer, JobOptions, StageReport, run_job, run_stage
from ridelog.plans.layout import Layout, read_gold
from ridelog.plans.refresh import ShrinkGuard
from ridelog.session import build_session
from ridelog.sinks.tables import write_table
from ridelog.sources.tables import read_table
from ridelog.table import Table

# Serialize task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ExtraLayer",
    "JobOptions",
    "Layout",
    "ProcessingError",
    "ShrinkGuard",
    "StageError",
    "StageReport",
    "Table",
    "TableExistsError",
    "UnknownStageError",
    "ValidationError",
    "build_session",
    "clean_rides",
    "daily_summary",
    "read_gold",
    "read_table",
    "run_job",
    "run_stage",
    "write_table",
]
