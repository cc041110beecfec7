"""Persistent storage for register data between runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orebook.operators.dedup import keep_first
from orebook.operators.skew import cluster_for_writing
from orebook.plans.claims.audits import incomplete_records
from orebook.plans.claims.cleaning import clean_claims, export_clean_csv
from orebook.plans.claims.summary import project_phases
from orebook.plans.ingest import archives
from orebook.plans.ingest.archives import LEDGER_COLUMNS, RAW, UnpackedArchives
from orebook.plans.publishing.screening import publish_valid_rows, validate_rows
from orebook.plans.refresh.incremental import ProcessSummary
from orebook.register import ARCHIVE_KEY, CLAIM_KEY, CLEAN_FIELDS, FASES, PROCESSOS
from orebook.runtime import (
    empty_table,
    run_concurrently,
    scratch_scope,
    session_settings,
)
from orebook.sinks.csv_files import write_csv_tree
from orebook.sinks.partitions import Load, StoreVersion
from orebook.sinks.rejects import RejectLog
from orebook.sinks.targets import Target

CLEAN = "clean"
# Within a state, records from all sites are treated as a single file in this sort order.
RECORD_ORDER = ("site_id", "rec")

# State sizes are heavily skewed. In a small store, Spark's default 4 MB file open cost outweighs
# the actual file sizes, so the largest files get packed into a single task.
_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}
_LEDGER_SCHEMA = "site_id bigint, uf string, modified_at timestamp_ntz, archive_id bigint, n_records bigint"


class RegisterStore:
    """Raw and clean records partitioned by state, a ledger of their source archives, and rejects.

    Each site is cleaned separately so it can be replaced independently. `summary` holds the claims
    merged across sites per state, and the processes derived from them. If `csv_folder` is set, each
    load also writes `<site_id>/<uf>.csv` there for every state it replaces.
    """

    def __init__(self, spark: SparkSession, root: str, csv_folder: str | None = None):
        self.spark = spark
        self.partitions = archives.archive_store(spark, root)
        self.root = self.partitions.log.root
        self.summary = ProcessSummary(spark, f"{root}/merged", ["uf", *RECORD_ORDER])
        self.rejects = RejectLog(spark, f"{root}/rejects")
        self._csv_folder = csv_folder

    def ledger(self) -> DataFrame:
        """Return the published archive and its record count for each site and state."""
        current = self.partitions.current()
        if current.is_empty:
            return empty_table(self.spark, _LEDGER_SCHEMA)
        return current.ledger().select(*LEDGER_COLUMNS)

    def clean_claims(self) -> DataFrame:
        """Return the last published clean claims, deduplicated across sites."""
        return _deduplicate_across_sites(self.partitions.current())

    def export(self, folder: str, states: Sequence[str] | None = None) -> DataFrame:
        """Export the clean claims for `states` (default: all) as one CSV file per state.

        States with no remaining records also get a file, which overwrites any stale export.
        """
        current = self.partitions.current()
        clean_df = _deduplicate_across_sites(current, states)
        export_states = current.values if states is None else states
        return export_clean_csv(clean_df, folder, RECORD_ORDER, export_states)

    def load_and_publish(self, unpacked: UnpackedArchives, target: Target) -> None:
        """Overwrite the states covered by the selected archives and publish the full register.

        The store commits last. If the run fails before then, the ledger is unchanged, so the next
        run detects the same stale states and reprocesses them.
        """
        load, raw_df = archives.begin_raw_load(unpacked, self.partitions)
        self.clean_and_publish(load, raw_df, target)
        load.commit()

    def load_records(self, records_df: DataFrame, entries_df: DataFrame) -> None:
        """Store and clean raw records with their ledger entries. The next run publishes them."""
        load = self.partitions.begin()
        load.replace_keys(entries_df.select(*LEDGER_COLUMNS))
        self._clean(load, load.write(cluster_for_writing(records_df, "uf"), RAW))
        load.commit()

    def rebuild(self, target: Target) -> None:
        """Reprocess and publish all stored raw records without contacting any site.

        Use this to populate a new target, recover lost clean data, or apply updated cleaning rules
        to states that are not stale.
        """
        raw_df = self.partitions.current().read(RAW)
        load = self.partitions.begin()
        load.replace_keys(self.ledger())
        self.clean_and_publish(load, load.write(raw_df, RAW), target)
        load.commit()

    def clean_and_publish(self, load: Load, raw_df: DataFrame, target: Target) -> None:
        """Clean a load's raw records and publish them along with the unchanged states."""
        with scratch_scope(self.spark), session_settings(self.spark, _SCAN_SETTINGS):
            clean_df = self._clean(load, raw_df)
            self._publish(load, target)
            if self._csv_folder:
                keys_df = (
                    load.ledger()
                    .filter(col("load_id") == load.load_id)
                    .select(*ARCHIVE_KEY)
                )
                write_csv_tree(
                    clean_df, self._csv_folder, keys_df, ["rec"], list(CLEAN_FIELDS)
                )

    def publish_if_behind(self, target: Target) -> None:
        """Publish if the store has unpublished changes, e.g. after importing existing files."""
        current = self.partitions.current()
        if not current.is_empty and current.changed_values(
            self.summary.claims.current()
        ):
            self._publish(current, target)

    def superseded_folders(self) -> list[str]:
        """List folders that no current table references, for a retention job between runs."""
        return [
            *self.partitions.superseded_folders(),
            *self.summary.superseded_folders(),
        ]

    def _clean(self, load: Load, raw_df: DataFrame) -> DataFrame:
        rejected_df = incomplete_records(raw_df).select(
            *ARCHIVE_KEY, "archive_id", "rec", "reason"
        )
        clean_df = clean_claims(raw_df, order=["rec"], within=["site_id"])
        written_df, _ = run_concurrently(
            self.spark,
            lambda: load.write(cluster_for_writing(clean_df, "uf"), CLEAN),
            lambda: self.rejects.set_aside("records", rejected_df),
        )
        return written_df

    def _publish(self, version: StoreVersion, target: Target) -> None:
        """Merge changed states, re-aggregate affected processes and republish the rest as is."""
        changed = version.changed_values(self.summary.claims.current())
        merged = self.summary.prepare(
            _deduplicate_across_sites(version, changed), changed
        )
        merged.take_stamps(version)
        processos = validate_rows(self.summary.read(merged).drop("touched"), PROCESSOS)
        fases = validate_rows(project_phases(merged.read()), FASES)
        publish_valid_rows(processos, fases, target, self.rejects)
        merged.commit()


def _deduplicate_across_sites(
    version: StoreVersion, states: Sequence[str] | None = None
) -> DataFrame:
    """Return the clean claims for `states` (default: all), deduplicated across sites."""
    return keep_first(version.read(CLEAN, states), CLAIM_KEY, RECORD_ORDER)
