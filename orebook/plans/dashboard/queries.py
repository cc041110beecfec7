"""Dashboard queries on `db_processos` and `db_fases`."""

from pyspark.sql import DataFrame, SparkSession

from orebook.plans.dashboard import portfolios, processes
from orebook.runtime import scratch_folder
from orebook.sinks.targets import ParquetTarget, replace_table
from orebook.sources.tables import read_states, read_table


def dashboard_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the denormalized dashboard table, replacing any existing version."""
    wide_table = processes.dashboard_table(
        _read_processos(spark, data_dir), _read_fases(spark, data_dir)
    )
    target = ParquetTarget(spark, output or scratch_folder(spark, "dashboard"))
    return replace_table(wide_table, target, "dashboard")


def state_phase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute process count and area by state and phase; subtotals count each process once."""
    return processes.state_phase_totals(
        _read_processos(spark, data_dir), _read_fases(spark, data_dir)
    )


def substance_use_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute process count, holder count and total area per substance and use."""
    return processes.substance_use_totals(_read_processos(spark, data_dir))


def yearly_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new processes per substance and year, with year-over-year change and running totals."""
    return processes.yearly_filings(_read_processos(spark, data_dir))


def state_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the processes that span each pair of states."""
    return processes.state_overlaps(
        _read_fases(spark, data_dir), read_states(spark, data_dir)
    )


def event_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of event codes and their most frequent descriptions."""
    return processes.event_code_dictionary(_read_processos(spark, data_dir))


def holder_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's total area and process, substance and state counts."""
    return portfolios.holder_portfolios(
        _read_processos(spark, data_dir), _read_fases(spark, data_dir)
    )


def top_holders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten holders by area in each state."""
    return portfolios.top_holders_by_state(
        _read_processos(spark, data_dir),
        _read_fases(spark, data_dir),
        read_states(spark, data_dir),
    )


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of claimed area among holders for each substance."""
    return portfolios.holder_concentration(_read_processos(spark, data_dir))


def _read_processos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_processos")


def _read_fases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_fases")
