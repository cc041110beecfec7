"""Spark session utilities: shared scratch space, lineage truncation and bounded collects."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from orebook.storage import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Logical plan nodes that neither shuffle nor run Python code.
_SCAN_PLAN_NODES = {
    "LogicalRelation",
    "LocalRelation",
    "Range",
    "Project",
    "Filter",
    "Union",
}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_id() -> str:
    """Generate a unique run or folder ID, sortable by creation time to the second."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def shared_folder(spark: SparkSession) -> str:
    """Return this session's folder under `spark.checkpoint.dir`, accessible to all executors.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current = sc.getCheckpointDir()
    if configured_dir and configured_dir.removeprefix("file://").rstrip("/") not in (
        current or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orebook-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{_scope_folder.get() or shared_folder(spark)}/{prefix}-{new_id()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Direct the block's scratch data to a new folder that is deleted on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    folder = scratch_folder(spark, "scope")
    filesystem, path = locate(folder)
    filesystem.create_dir(path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        with suppress(OSError):
            filesystem.delete_dir(path)


def save_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Parquet and read it back. `folder` must not already exist."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` by writing it to the shared folder and reading it back.

    The result survives executor loss. Unlike a checkpoint, a Parquet table gives the optimizer
    accurate size statistics and supports downstream column pruning.
    """
    return save_parquet(df, scratch_folder(df.sparkSession, "table"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` unless its plan is a simple scan that is already cheap to re-read."""
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() not in _SCAN_PLAN_NODES:
            return materialize(df)
        children = node.children()
        nodes += [children.apply(index) for index in range(children.size())]
    return df


@contextmanager
def reusing(*dfs: DataFrame) -> Iterator[None]:
    """Persist DataFrames for reuse across the block's actions, and unpersist them on exit.

    Unlike `materialize`, this also benefits DataFrames built elsewhere from the same logical plan.
    Data is cached on executor disks only, and lost partitions are recomputed. Pass each DataFrame
    before any that are derived from it.
    """
    try:
        for df in dfs:
            df.persist(StorageLevel.DISK_ONLY)
        yield
    finally:
        for df in reversed(dfs):
            df.unpersist()


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer detect this and eliminate joins."""
    return spark.createDataFrame([], schema).limit(0)


def text_table(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Create a small, single-column DataFrame of distinct strings with known size statistics."""
    return spark.createDataFrame(
        pa.table({column: pa.array(sorted(set(values)), pa.string())})
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `df` is within `spark.sql.autoBroadcastJoinThreshold`, so Spark will broadcast it."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A scan with at least one file or one full split per core is returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_small_scan = (
        estimate_size_bytes(df) < cores * split_bytes and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if is_small_scan else df


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide stage in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def distribute_work(work_items: DataFrame) -> DataFrame:
    """Repartition small but expensive work items, such as file ranges, across the cluster.

    The partition count is explicit because AQE would otherwise coalesce them into a single task.
    """
    return work_items.repartition(task_count(work_items.sparkSession))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all, and return their results."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
