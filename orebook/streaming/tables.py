"""A `foreachBatch` helper and an exactly-once Parquet sink for streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from orebook.operators.dedup import keep_last
from orebook.runtime import new_id, scratch_scope, session_settings
from orebook.sinks.commits import CommitLog
from orebook.storage import child_names

MAX_LAYERS = 32

# State grows with the register, so keep it off-heap in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a checkpointed query that passes each batch's new and updated rows to `batch_handler`.

    With a trigger `interval`, such as `10 minutes`, the query keeps running; otherwise it stops
    after processing all available data. Scratch data is cleaned up after each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_settings(stream.sparkSession, _STATE_SETTINGS):
        return writer.start(checkpointLocation=checkpoint_dir)


class StreamTable:
    """A sink table for a single streaming query, stored alongside that query's checkpoint.

    Each micro-batch is written as a new layer, so write cost is independent of table size. In a
    keyed table, rows in later layers supersede earlier rows with the same key. Compaction is
    tiered: when the latest `max_layers` layers share a tier, they are merged into one layer of the
    next tier and older layers are untouched. This keeps write amplification logarithmic.
    """

    def __init__(self, spark: SparkSession, root: str, max_layers: int = MAX_LAYERS):
        if max_layers < 2:
            raise ValueError("it takes at least two layers to merge")
        self._log = CommitLog(spark, root)
        self._max_layers = max_layers

    def start(
        self,
        stream: DataFrame,
        keys: Sequence[str] = (),
        interval: str | None = None,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Start a query that upserts rows by `keys`, or appends them if no keys are given.

        `finish` transforms each micro-batch before it is written, for operations that streaming
        DataFrames do not support.
        """
        return start_foreach_batch(
            stream,
            lambda batch_df, batch_id: self.add_batch(finish(batch_df), batch_id, keys),
            f"{self._log.root}/progress",
            interval,
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._log.latest().number > 0

    def add_batch(
        self, batch_df: DataFrame, batch_id: int, keys: Sequence[str] = ()
    ) -> None:
        """Commit a micro-batch together with its ID, unless it has already been committed."""
        last_commit = self._log.latest()
        if last_commit.content and batch_id <= last_commit.content["batch_id"]:
            # A replayed batch must still be evaluated, or Spark will not checkpoint its state.
            batch_df.write.format("noop").mode("append").save()
            return
        layers = last_commit.content.get("layers", [])
        tiers = last_commit.content.get("tiers", [0] * len(layers))
        n = self._max_layers
        while len(tiers) >= n and tiers[-n] == tiers[-1]:
            compacted = self._write_layer(
                self._merged(last_commit.content | {"layers": layers[-n:]})
            )
            layers = [*layers[:-n], compacted]
            tiers = [*tiers[:-n], tiers[-1] + 1]
        with_batch_id = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        metadata = {
            "batch_id": batch_id,
            "keys": list(keys),
            "layers": [*layers, self._write_layer(with_batch_id)],
            "tiers": [*tiers, 0],
            "schema": with_batch_id.schema.jsonValue(),
        }
        self._log.append(last_commit, metadata)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        metadata = self._log.latest().content
        if not metadata:
            raise LookupError(f"no batch has been written to {self._log.root}")
        return self._merged(metadata).drop("batch_id")

    def superseded_folders(self) -> list[str]:
        """List layers replaced by compaction or never committed, for cleanup between runs."""
        active_layers = self._log.latest().content.get("layers", [])
        layers = (f"layers/{name}" for name in child_names(f"{self._log.root}/layers"))
        return [
            f"{self._log.root}/{layer}"
            for layer in layers
            if layer not in active_layers
        ]

    def _merged(self, metadata: dict) -> DataFrame:
        df = self._log.scan(metadata["layers"], metadata["schema"])
        needs_dedup = metadata["keys"] and len(metadata["layers"]) > 1
        return keep_last(df, metadata["keys"], ["batch_id"]) if needs_dedup else df

    def _write_layer(self, df: DataFrame) -> str:
        layer = f"layers/{new_id()}"
        df.write.parquet(f"{self._log.root}/{layer}")
        return layer
