"""Readers for the input tables shared by several plan packages."""

from pyspark.sql import DataFrame, SparkSession

from orebook.operators.constraints import TableSpec
from orebook.plans.claims.cleaning import clean_claims
from orebook.register import FASES, PROCESSOS
from orebook.runtime import repartition_small_scan
from orebook.sources.tables import read_table


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fetched directory listing pages."""
    return repartition_small_scan(read_table(spark, data_dir, "listing_pages"))


def scan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all downloaded archives, with their bytes in `content`."""
    archives = read_table(spark, data_dir, "claim_archives").drop("landed_at")
    return archives.withColumnRenamed("zip_bytes", "content")


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `scan_archives`, repartitioned if needed to use all cores."""
    return repartition_small_scan(scan_archives(spark, data_dir))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current raw records."""
    return read_table(spark, data_dir, "raw_claims")


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current raw records and clean them on the fly."""
    return clean_claims(read_raw(spark, data_dir))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all earlier releases."""
    return read_table(spark, data_dir, "claim_history")


def read_published(spark: SparkSession, data_dir: str) -> dict[TableSpec, DataFrame]:
    """Read both published tables, parent table first."""
    return {
        spec: read_table(spark, data_dir, f"db_{spec.name}")
        for spec in (PROCESSOS, FASES)
    }
