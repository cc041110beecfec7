"""Queries on `claim_archives` and `dbf_files`."""

from pyspark.sql import DataFrame, SparkSession

from orebook.plans.ingest import audits
from orebook.plans.ingest.archives import unpack_latest_archives, validate_archives
from orebook.plans.ingest.layouts import schema_drift
from orebook.plans.inputs import read_archives
from orebook.sinks.rejects import RejectLog
from orebook.sources.tables import read_states, read_table


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every downloaded archive before ingestion and report any failure reason."""
    archives = validate_archives(
        read_archives(spark, data_dir), read_states(spark, data_dir)
    )
    return archives.select("archive_id", "status", "n_live", "n_deleted")


def archive_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive versions whose record count dropped by 25% or more from the previous version."""
    archives = validate_archives(
        read_archives(spark, data_dir), read_states(spark, data_dir)
    )
    return audits.archive_shrinkage(archives)


def site_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with conflicting values across the latest archives of different sites."""
    archives = read_archives(spark, data_dir)
    unpacked = unpack_latest_archives(
        archives, read_states(spark, data_dir), RejectLog(spark)
    )
    return audits.site_conflicts(unpacked.records())


def dbf_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per field across the headers of the standalone dBASE files."""
    files = read_table(spark, data_dir, "dbf_files")
    return schema_drift(files.selectExpr("file_id", "dbf_bytes AS content"))
