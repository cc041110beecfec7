"""Queries on `claim_history`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orebook.plans.history import changes, phases, sketches
from orebook.plans.inputs import read_history
from orebook.runtime import scratch_folder
from orebook.sinks.targets import ParquetTarget, replace_table

MONTH_STARTS = tuple(date(2024, month, 1) for month in range(2, 8))


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed from the successive full releases of each state."""
    return changes.release_changes(read_history(spark, data_dir))


def process_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of phase, holder and area, which refreshes do not retain."""
    target = ParquetTarget(spark, output or scratch_folder(spark, "history"))
    versions = changes.process_versions(read_history(spark, data_dir))
    return replace_table(versions, target, "process_versions")


def monthly_register(
    spark: SparkSession, data_dir: str, days: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Compute process count and total area by state and phase as of the start of each month."""
    return changes.register_as_of(read_history(spark, data_dir), days)


def holder_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processes whose holder changed between releases."""
    return changes.holder_transfers(read_history(spark, data_dir))


def phase_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute phase transition frequencies between consecutive releases."""
    return phases.phase_transitions(read_history(spark, data_dir))


def phase_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast process counts per state and phase for the next twelve releases."""
    return phases.phase_outlook(read_history(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct process and holder counts per release, per state and overall."""
    return sketches.estimate_distinct_counts(read_history(spark, data_dir))
