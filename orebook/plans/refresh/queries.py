"""Scheduled runs, replayed on an empty store from `listing_pages` and `claim_archives`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orebook.operators.columns import union_all
from orebook.plans.dashboard.reports import dashboard_report
from orebook.plans.ingest.archives import archive_store, read_stored_claim_fields
from orebook.plans.listings.staleness import file_inventory
from orebook.plans.refresh.replay import replay_runs
from orebook.plans.refresh.store import RegisterStore
from orebook.register import ARCHIVE_KEY, CLEAN_FIELDS, PROCESSOS
from orebook.runtime import scratch_folder
from orebook.sinks.rejects import RejectLog
from orebook.sinks.targets import ParquetTarget, read_or_empty
from orebook.sources.files import with_file_sizes
from orebook.sources.tables import read_states, read_table

# Cutoff date for the first run. Later runs read the full crawl.
FIRST_RUN = date(2024, 4, 1)


def refresh_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `processos` after an initial full load followed by an incremental load."""
    target = ParquetTarget(spark, scratch_folder(spark, "published"))
    replay_runs(
        spark, data_dir, [FIRST_RUN, None], scratch_folder(spark, "store"), target
    )
    return read_or_empty(spark, target, PROCESSOS)


def refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-state statuses for three runs. The third repeats the second and loads nothing."""
    target = ParquetTarget(spark, scratch_folder(spark, "published"))
    store = scratch_folder(spark, "store")
    return replay_runs(spark, data_dir, [FIRST_RUN, None, None], store, target)


def refresh_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages, archives, records and rows rejected in one full run, by reason."""
    store = RegisterStore(spark, scratch_folder(spark, "store"))
    replay_runs(spark, data_dir, [None], store, scratch_folder(spark, "published"))
    return store.rejects.totals()


def refresh_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published process counts and hectares by state and phase after each of two runs."""
    store = scratch_folder(spark, "store")
    target = scratch_folder(spark, "published")
    reports = []
    for run_no, cutoff_date in enumerate([FIRST_RUN, None], start=1):
        replay_runs(spark, data_dir, [cutoff_date], store, target)
        totals_df = dashboard_report(spark, target, "state_phase_totals")
        reports.append(totals_df.selectExpr(f"{run_no} AS run_no", "*"))
    return union_all(reports)
