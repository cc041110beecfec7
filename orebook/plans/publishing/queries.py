"""Queries on the published tables `db_processos` and `db_fases`."""

from pyspark.sql import DataFrame, SparkSession

from orebook.operators.constraints import check_foreign_key
from orebook.plans.claims.queries import summarize_processes
from orebook.plans.inputs import read_clean, read_published
from orebook.plans.publishing import changes, screening
from orebook.register import FASES, PROCESS_KEY, PROCESSOS
from orebook.runtime import materialize, scratch_folder
from orebook.sinks.rejects import RejectLog
from orebook.sinks.targets import ParquetTarget
from orebook.sources.tables import read_table


def orphan_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published phase rows that have no matching process."""
    tables = read_published(spark, data_dir)
    return check_foreign_key(tables[FASES], tables[PROCESSOS], PROCESS_KEY)


def publish_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, updates and deletes in `processos` from publishing the raw records."""
    published_df = read_table(spark, data_dir, "db_processos")
    return changes.publish_diff(summarize_processes(spark, data_dir), published_df)
