"""Replay scheduled runs from a crawler's saved pages and archives, as in a backfill."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orebook.operators.columns import union_all
from orebook.plans.refresh.job import incremental_refresh
from orebook.plans.refresh.locations import CrawlSource
from orebook.plans.refresh.store import RegisterStore
from orebook.sinks.targets import Target
from orebook.sources.tables import read_states


def replay_runs(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date | None],
    store: RegisterStore | str,
    target: Target | str,
) -> DataFrame:
    """Refresh once per cutoff date using pages fetched before it; return all statuses by `run_no`.

    A cutoff of None reads the full crawl.
    """
    states = read_states(spark, data_dir)
    statuses = []
    for run_no, cutoff_date in enumerate(cutoff_dates, start=1):
        source = CrawlSource(spark, data_dir, before=cutoff_date)
        status_df = incremental_refresh(spark, source, store, target, states)
        statuses.append(status_df.selectExpr(f"{run_no} AS run_no", "*"))
    return union_all(statuses)
