"""Partitioned Parquet tables with atomic overwrite by key, such as by state.

Spark's dynamic partition overwrite leaves stale rows for keys with no new data, and a job that
fails mid-commit leaves a mix of old and new data. Instead, each load writes to its own folder,
`<root>/<table>/load_id=<id>/<column>=<value>`, and a ledger maps each key to its current load.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, input_file_name, lit
from pyspark.sql.types import StructType

from orebook.operators.columns import union_all
from orebook.operators.joins import lookup_join
from orebook.operators.skew import cluster_for_writing
from orebook.runtime import collect_bounded, materialize, new_id, save_parquet
from orebook.sinks.commits import Commit, CommitLog
from orebook.storage import child_names

MAX_LIVE_FOLDERS = 1_000_000
DEFAULT_TABLE = "rows"


class PartitionStore:
    """A set of tables that share a ledger and are partitioned by the string column `partition_by`.

    `within` adds key columns, such as a site, so that part of a partition can be overwritten.
    Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str,
        within: Sequence[str] = (),
    ):
        self.log = CommitLog(spark, root)
        self.partition_by = partition_by
        self.keys = [*within, partition_by]

    def current(self) -> "StoreVersion":
        """Return the latest committed snapshot, which is isolated from later loads."""
        return StoreVersion(self, self.log.latest().content)

    def begin(self) -> "Load":
        """Start a load. Its changes are not visible to readers until it commits."""
        return Load(self, self.log.latest())

    def compact(self) -> None:
        """Rewrite the live rows of each partition folder with a file that is at least half stale.

        A folder is scanned and uses storage as long as it contains a live key. Other folders are
        left unchanged. Readers see the same rows before, during and after compaction.
        """
        base = self.log.latest()
        current = StoreVersion(self, base.content)
        if current.is_empty:
            return
        ledger = current.ledger()
        to_compact = ledger.join(
            current.wasteful_folders(), ["load_id", self.partition_by], "left_semi"
        )
        entries = materialize(to_compact.select(*ledger.columns).drop("load_id"))
        if entries.isEmpty():
            return
        load = Load(self, base)
        load.replace_keys(entries)
        load.take_stamps(current)
        for table in current.tables:
            live_df = current.read(table, load.replaced_values)
            rewrite_df = live_df.join(entries, self.keys, "left_semi").select(
                *live_df.columns
            )
            load.write(cluster_for_writing(rewrite_df, self.partition_by), table)
        load.commit()

    def superseded_folders(self) -> list[str]:
        """List load and partition folders with no live keys, for a retention job between runs."""
        content = self.log.latest().content
        superseded = []
        for table in content.get("schemas", ()):
            live = {content["load_id"]: None} if table == "ledger" else content["live"]
            for load in child_names(f"{self.log.root}/{table}"):
                folder, load_id = (
                    f"{self.log.root}/{table}/{load}",
                    _parse_partition_value(load),
                )
                if load_id not in live:
                    superseded.append(folder)
                elif table != "ledger":
                    stale = (
                        p
                        for p in child_names(folder)
                        if _parse_partition_value(p) not in live[load_id]
                    )
                    superseded += [f"{folder}/{partition}" for partition in stale]
        return superseded


class StoreVersion:
    """A point-in-time snapshot of a store's tables."""

    def __init__(self, store: PartitionStore, content: dict):
        self._store = store
        self._content = content

    @property
    def is_empty(self) -> bool:
        """Whether the store has never been loaded."""
        return not self._content

    @property
    def load_id(self) -> str:
        """The ID of the load that created this version."""
        return self._content["load_id"]

    @property
    def tables(self) -> list[str]:
        """The table names, excluding the ledger."""
        return [
            table for table in self._content.get("schemas", {}) if table != "ledger"
        ]

    @property
    def values(self) -> list[str]:
        """The partition values in the ledger, including those of empty partitions."""
        return sorted(
            {v for values in self._content.get("live", {}).values() for v in values}
        )

    @property
    def stamps(self) -> dict[str, str]:
        """Each partition's version stamp, which changes whenever one of its keys gets new rows."""
        return self._content.get("stamps", dict.fromkeys(self.values, ""))

    def changed_values(self, other: "StoreVersion") -> list[str]:
        """Return the partition values whose version stamps differ from those in `other`."""
        return sorted(
            {value for value, _ in self.stamps.items() ^ other.stamps.items()}
        )

    @property
    def replaced_values(self) -> list[str]:
        """The partitions in which this version's load overwrote at least one key."""
        return self._content["live"][self.load_id]

    def ledger(self) -> DataFrame:
        """Return the latest ledger entry for each key, with the `load_id` that stores its rows."""
        schema = self._schema("ledger")
        return self._store.log.scan([f"ledger/load_id={self.load_id}"], schema)

    def read(
        self, table: str = DEFAULT_TABLE, values: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table's live rows, pruning the scan to the partitions in `values` if given."""
        column = self._store.partition_by
        column_names = StructType.fromJson(self._schema(table)).names
        live = self._content["live"]
        selected = [
            f"{load_id}/{value}"
            for load_id, partition_values in live.items()
            for value in partition_values
            if values is None or value in values
        ]
        df = self._scan(table, list(live)).filter(
            concat_ws("/", "load_id", column).isin(selected)
        )
        if self._store.keys != [column] and len(live) > 1:
            join_keys = [*self._store.keys, "load_id"]
            df = lookup_join(
                df, self.ledger().select(*join_keys), join_keys, "left_semi"
            )
        return df.select(*column_names)

    def wasteful_folders(self) -> DataFrame:
        """Return the `load_id` and partition of each file with at least 50% stale rows."""
        keys = [*self._store.keys, "load_id"]
        load_ids = list(self._content["live"])
        file = input_file_name().alias("file")
        df = union_all(
            self._scan(table, load_ids).select(*keys, file) for table in self.tables
        )
        row_counts = df.groupBy(*keys, "file").count()
        return (
            row_counts.join(
                self.ledger().selectExpr(*keys, "TRUE AS is_current"), keys, "left"
            )
            .groupBy("load_id", self._store.partition_by, "file")
            .agg(expr("sum(IF(is_current, count, -count)) AS surplus"))
            .filter("surplus <= 0")
        )

    def _schema(self, table: str) -> dict:
        if table not in self._content.get("schemas", {}):
            raise LookupError(f"{self._store.log.root} has no table {table}")
        return self._content["schemas"][table]

    def _scan(self, table: str, load_ids: Sequence[str]) -> DataFrame:
        log = self._store.log
        column = self._store.partition_by
        schema = StructType.fromJson(self._schema(table)).add("load_id", "string")
        folders = [f"{table}/load_id={load_id}" for load_id in load_ids]
        df = log.scan(folders, schema.jsonValue(), basePath=f"{log.root}/{table}")
        return _restore_empty_key(df, column)


class Load(StoreVersion):
    """An uncommitted overwrite. Reading from it shows the store as it will be after the commit."""

    def __init__(self, store: PartitionStore, base: Commit):
        super().__init__(store, {"load_id": new_id(), "schemas": {}})
        self._base = base

    def replace_keys(self, entries: DataFrame) -> None:
        """Upsert `entries` (one row per key to overwrite) into the ledger, keeping all columns."""
        store = self._store
        ledger = entries.withColumn("load_id", lit(self.load_id))
        if self._base.content:
            base_ledger = StoreVersion(store, self._base.content).ledger()
            ledger = ledger.unionByName(
                base_ledger.join(entries, store.keys, "left_anti")
            )
        ledger = save_parquet(ledger, f"{store.log.root}/ledger/load_id={self.load_id}")
        live = {self.load_id: []}
        folders = ledger.select("load_id", store.partition_by).distinct()
        for load_id, value in collect_bounded(
            folders, MAX_LIVE_FOLDERS, "partition folders"
        ):
            if value is None:
                raise ValueError(f"{store.partition_by} must not be null")
            live.setdefault(load_id, []).append(value)
        stamps = StoreVersion(store, self._base.content).stamps
        self._content["stamps"] = stamps | dict.fromkeys(
            live[self.load_id], self.load_id
        )
        self._content["live"] = live
        self._content["schemas"]["ledger"] = ledger.schema.jsonValue()

    def take_stamps(self, source: StoreVersion) -> None:
        """Copy version stamps from `source` when the load only moves or derives from its data.

        Must be called after `replace_keys`.
        """
        self._content["stamps"] = source.stamps

    def write(self, df: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
        """Write the new rows for the overwritten keys and read back only those rows."""
        is_incremental = self._content.get("live", {}).keys() != {self.load_id}
        if (
            self._base.content
            and is_incremental
            and table not in self._base.content["schemas"]
        ):
            raise ValueError(f"the earlier loads of this store have no table {table}")
        folder = f"{self._store.log.root}/{table}/load_id={self.load_id}"
        df.write.partitionBy(self._store.partition_by).parquet(folder)
        self._content["schemas"][table] = df.schema.jsonValue()
        return self._scan(table, [self.load_id]).select(*df.columns)

    def commit(self) -> None:
        """Commit the load atomically across all tables."""
        expected_tables = {"ledger", *self._base.content.get("schemas", ())}
        if missing_tables := expected_tables - self._content["schemas"].keys():
            raise ValueError(
                f"the load did not write {', '.join(sorted(missing_tables))}"
            )
        self._store.log.append(self._base, self._content)


def overwrite_partitions(
    df: DataFrame, path: str, key: str, also_clear: DataFrame | None = None
) -> None:
    """Overwrite the partitions present in `df`, leaving other partitions' files unchanged.

    Partitions listed in the single-column DataFrame `also_clear` are overwritten even if `df` has
    no rows for them.
    """
    load = PartitionStore(df.sparkSession, path, key).begin()
    written = load.write(cluster_for_writing(df, key)).select(key)
    load.replace_keys(
        (written if also_clear is None else written.union(also_clear)).distinct()
    )
    load.commit()


def read_partitions(
    spark: SparkSession, path: str, key: str, values: Sequence[str] | None = None
) -> DataFrame:
    """Read a table written by `overwrite_partitions`, or only its partitions in `values`."""
    return PartitionStore(spark, path, key).current().read(values=values)


def save_partitioned(df: DataFrame, folder: str, key: str) -> DataFrame:
    """Write a new plain Parquet table partitioned by the non-null string `key` and read it back."""
    cluster_for_writing(df, key).write.partitionBy(key).parquet(folder)
    written = df.sparkSession.read.schema(df.schema).parquet(folder)
    return _restore_empty_key(written, key).select(*df.columns)


def _parse_partition_value(folder_name: str) -> str:
    """Parse the partition value from a Hive-style folder name such as `uf=AC`."""
    value = folder_name.partition("=")[2]
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)


def _restore_empty_key(df: DataFrame, key: str) -> DataFrame:
    """Convert null partition values back to empty strings.

    Partition paths do not distinguish the two, and keys are never null.
    """
    return df.fillna("", [key])
