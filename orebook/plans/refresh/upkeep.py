"""Standalone storage maintenance job for a long-running refresh pipeline."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from orebook.operators.columns import union_all
from orebook.plans.refresh.store import RegisterStore
from orebook.runtime import empty_table, scratch_scope, text_table
from orebook.sinks.targets import ParquetTarget
from orebook.sources.files import list_files
from orebook.storage import child_names


class StorageUsage(NamedTuple):
    """File count and total size of a set of data files."""

    n_files: int
    n_bytes: int


class CompactionResult(NamedTuple):
    """Storage usage `before` compaction and projected usage `after` deleting `superseded` folders."""

    before: StorageUsage
    after: StorageUsage
    superseded: list[str]


def compact_register(
    spark: SparkSession, store: str, target: str | None = None
) -> CompactionResult:
    """Compact the store and list the superseded folders in it and in its Parquet target.

    Live rows are rewritten out of mostly superseded files. Row contents and state timestamps are
    unchanged, even if the job fails partway. All superseded data worth reclaiming then sits in
    separate folders. Deleting them is left to the caller, since readers may still have them open.
    """
    register = RegisterStore(spark, store)
    roots = [store] if target is None else [store, target]
    with scratch_scope(spark):
        usage_before = _compute_usage(_list_data_files(spark, roots))
        register.partitions.compact()
        superseded = register.superseded_folders()
        if target is not None:
            superseded += ParquetTarget(spark, target).superseded_folders()
        # Files sit either directly in a superseded folder or in one of its partition directories.
        unused_df, live_df = text_table(spark, "folder", superseded), _list_data_files(
            spark, roots
        )
        for depth in (1, 2):
            folder = regexp_replace("path", rf"(/[^/]+){{{depth}}}\z", "")
            live_df = live_df.withColumn("folder", folder).join(
                unused_df, "folder", "left_anti"
            )
        return CompactionResult(usage_before, _compute_usage(live_df), superseded)


def _list_data_files(spark: SparkSession, roots: list[str]) -> DataFrame:
    listings = [
        list_files(spark, root, "*.parquet") for root in roots if child_names(root)
    ]
    return union_all([empty_table(spark, "path string, n_bytes bigint"), *listings])


def _compute_usage(files_df: DataFrame) -> StorageUsage:
    return StorageUsage(
        *files_df.selectExpr("count(*)", "coalesce(sum(n_bytes), 0)").first()
    )
