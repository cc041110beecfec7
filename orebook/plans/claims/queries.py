"""Queries on `raw_claims`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orebook.operators.dedup import distinct_rows
from orebook.plans.claims import cleaning, events, profiles, summary
from orebook.plans.inputs import read_clean, read_raw
from orebook.register import CLEAN_FIELDS
from orebook.runtime import scratch_folder
from orebook.sinks.partitions import save_partitioned

# Date of the `raw_claims` snapshot.
SNAPSHOT_DATE = date(2024, 7, 1)


def clean_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one clean row per process, phase and state, partitioned by state."""
    output_dir = output or scratch_folder(spark, "clean")
    return save_partitioned(read_clean(spark, data_dir), output_dir, "uf")


def summarize_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the holder, substance, total area and last event of each process."""
    return summary.summarize_processes(read_clean(spark, data_dir))


def project_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phases and states of each process."""
    return summary.project_phases(read_clean(spark, data_dir))


def distinct_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw records, keeping the lowest `rec_id` of each."""
    return distinct_rows(read_raw(spark, data_dir), "rec_id")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, placeholders, cardinality and length per state and text column."""
    return profiles.column_profile(read_raw(spark, data_dir))


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text that was decoded with the wrong encoding, along with its repaired value."""
    return profiles.find_mojibake_cells(read_raw(spark, data_dir))


def approx_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate claim area quantiles for each substance."""
    return profiles.area_quantiles(read_raw(spark, data_dir))


def approx_frequent_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holders that appear in at least 0.5% of the raw records with a holder name."""
    return profiles.frequent_holders(read_raw(spark, data_dir))


def parse_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's last event and validated date, including the year that cleaning drops."""
    return events.parse_last_event(read_raw(spark, data_dir))


def dormant_processes(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return processes that have been inactive for more than five years."""
    return events.dormant_processes(read_raw(spark, data_dir), as_of)
