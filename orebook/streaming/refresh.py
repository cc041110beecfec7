"""Incrementally refresh and publish the register as new archives land."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from orebook.plans.ingest.archives import RECENCY_ORDER, unpack_latest_archives
from orebook.plans.ingest.landing import landed_archives
from orebook.plans.refresh.locations import as_target
from orebook.plans.refresh.store import RegisterStore
from orebook.register import ARCHIVE_KEY, STATES
from orebook.runtime import materialize
from orebook.sinks.targets import Target
from orebook.sources.files import list_files
from orebook.streaming.inputs import read_path_stream
from orebook.streaming.tables import start_foreach_batch


def refresh_stream(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    target: Target | str,
    states: Sequence[str] = STATES,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Watch `landing_dir` and republish both tables when a micro-batch changes a state's data."""
    register, target = RegisterStore(spark, store_dir), as_target(spark, target)

    def process_batch(files: DataFrame, _: int) -> None:
        # A zero-byte file triggers a micro-batch without producing a row, but must be reported.
        empty_files = (
            list_files(spark, landing_dir).filter("n_bytes = 0").select("path")
        )
        apply_archives(
            landed_archives(materialize(empty_files.union(files))),
            register,
            target,
            states,
        )

    path_stream = read_path_stream(spark, landing_dir, files_per_batch)
    return start_foreach_batch(
        path_stream, process_batch, f"{store_dir}/progress", interval
    )


def apply_archives(
    archives: DataFrame,
    register: RegisterStore,
    target: Target,
    states: Sequence[str] = STATES,
) -> None:
    """Load and publish the valid archives that are newer than the stored versions.

    Checking against the ledger makes batch replays idempotent and skips late-arriving old versions.
    """
    loaded_versions = register.ledger().select(
        *ARCHIVE_KEY, struct(*RECENCY_ORDER).alias("held")
    )
    unpacked = unpack_latest_archives(archives, states, register.rejects)
    is_newer = isnull("held") | (struct(*RECENCY_ORDER) > col("held"))
    updates = materialize(
        unpacked.chosen.join(loaded_versions, list(ARCHIVE_KEY), "left").filter(
            is_newer
        )
    )
    if not updates.isEmpty():
        register.load_and_publish(unpacked._replace(chosen=updates), target)
