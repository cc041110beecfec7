"""Validate state archives and extract raw records from the valid ones.

An archives DataFrame has `archive_id`, `site_id`, `file_name` and `modified_at`, and either the
archive's bytes in `content` or its location in `path`.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from orebook.functions.encoding import LATIN_1
from orebook.functions.text import file_stem, key_to_path
from orebook.operators.columns import tag_source
from orebook.operators.dedup import keep_last
from orebook.operators.joins import lookup_join
from orebook.operators.skew import cluster_for_writing
from orebook.register import ARCHIVE_KEY, SOURCE_FIELDS, STATES
from orebook.runtime import distribute_work, empty_table, materialize, run_concurrently
from orebook.sinks.partitions import Load, PartitionStore
from orebook.sinks.rejects import RejectLog
from orebook.sources.archives import inspect_archives, unpack_archives, unzip_members
from orebook.sources.dbase import OTHER_FIELDS, extract_fields, locate_fields

RAW = "raw"
# Sort columns that order a state's archives from oldest to newest.
RECENCY_ORDER = ("modified_at", "archive_id")
LEDGER_COLUMNS = (*ARCHIVE_KEY, *RECENCY_ORDER, "n_records")

_ARCHIVE_ID_COLUMNS = ("archive_id", "site_id", "file_name", "modified_at")
_RAW_SCHEMA = "site_id bigint, uf string, archive_id bigint, rec bigint, " + ", ".join(
    f"{name} {data_type}" for name, data_type in SOURCE_FIELDS.items()
)


def archive_store(spark: SparkSession, root: str) -> PartitionStore:
    """Return a store partitioned by state, where each (site, state) is replaced independently."""
    return PartitionStore(spark, root, partition_by="uf", within=["site_id"])


def validate_archives(archives: DataFrame, states: Sequence[str] = STATES) -> DataFrame:
    """Add each archive's state, its `status` and, if that is `ok`, its record counts."""
    return inspect_archives(_with_member_name(archives, states), list(SOURCE_FIELDS))


class UnpackedArchives(NamedTuple):
    """The `chosen` archives, one per site and state, and a superset of their undecoded records."""

    chosen: DataFrame
    undecoded: DataFrame

    def records(
        self, schema: Mapping[str, str] = SOURCE_FIELDS, strict: bool = False
    ) -> DataFrame:
        """Decode all fields of the chosen archives' records, taking the state from the file name."""
        join_key = _locator_column(self.chosen)
        field_layouts = locate_fields(self.chosen, schema, strict)
        records = lookup_join(
            self.undecoded.select(join_key, "rec", "record"), field_layouts, [join_key]
        )
        decoded = extract_fields(records, schema, LATIN_1)
        return decoded.select(*ARCHIVE_KEY, "archive_id", "rec", *schema, OTHER_FIELDS)


def unpack_latest_archives(
    archives: DataFrame, states: Sequence[str], rejects: RejectLog
) -> UnpackedArchives:
    """Unpack the latest valid archive per site and state, and quarantine invalid ones.

    Validation and extraction share a single pass, and archive bytes are never shuffled. For
    archives referenced by path, records are extracted only from the latest version; an older one
    is reopened as a fallback only if the latest is invalid.
    """
    candidates = _with_member_name(_mark_latest_candidates(archives), states)
    unpacked_rows = unpack_archives(candidates, list(SOURCE_FIELDS))
    validation_results = unpacked_rows.filter("status IS NOT NULL").drop(
        "rec", "record"
    )
    valid_archives = validation_results.filter("status = 'ok'").withColumnRenamed(
        "n_live", "n_records"
    )
    latest_valid, _ = run_concurrently(
        archives.sparkSession,
        lambda: materialize(keep_last(valid_archives, ARCHIVE_KEY, RECENCY_ORDER)),
        lambda: _quarantine_failures(validation_results, rejects),
    )
    if "path" in archives.columns:
        fallbacks = latest_valid.filter("NOT wants_records").select(*candidates.columns)
        if not fallbacks.isEmpty():
            to_unpack = distribute_work(
                fallbacks.withColumn("wants_records", lit(True))
            )
            unpacked_rows = unpacked_rows.unionByName(
                unpack_archives(to_unpack, list(SOURCE_FIELDS))
            )
    return UnpackedArchives(latest_valid, unpacked_rows.filter("status IS NULL"))


def begin_raw_load(
    unpacked: UnpackedArchives, store: PartitionStore
) -> tuple[Load, DataFrame]:
    """Write the chosen archives' records; return the uncommitted load and those records."""
    load = store.begin()
    raw, _ = run_concurrently(
        unpacked.chosen.sparkSession,
        lambda: load.write(cluster_for_writing(unpacked.records(), "uf"), RAW),
        lambda: load.replace_keys(unpacked.chosen.select(*LEDGER_COLUMNS)),
    )
    return load, raw


def ingest_archives(
    archives: DataFrame,
    store: PartitionStore,
    rejects: RejectLog,
    states: Sequence[str] = STATES,
) -> DataFrame:
    """Overwrite each state in the raw store with its latest valid archive; return those archives."""
    unpacked = unpack_latest_archives(archives, states, rejects)
    load, _ = begin_raw_load(unpacked, store)
    load.commit()
    return unpacked.chosen.select(*LEDGER_COLUMNS)


def read_stored_claim_fields(store: PartitionStore) -> DataFrame:
    """Read raw records without the fields that cleaning discards. A new store returns no rows."""
    current = store.current()
    if current.is_empty:
        return empty_table(store.log.spark, _RAW_SCHEMA)
    return current.read(RAW).drop(OTHER_FIELDS)


def extract_attribute_tables(
    archives: DataFrame, destination: str, rejects: RejectLog
) -> DataFrame:
    """Extract `<name>.dbf` from each `<name>.zip`, skipping geometry and all other members.

    Returns the members written under `destination`. Archives that yield none are quarantined.
    """
    member_name = key_to_path(file_stem("file_name", ".zip"), suffix=".dbf")
    to_extract = archives.withColumn("member_name", member_name)
    members = unzip_members(to_extract, destination, "archive_id")
    _quarantine_failures(members, rejects)
    return members.filter("status = 'ok'")


def _with_member_name(archives: DataFrame, states: Sequence[str]) -> DataFrame:
    is_state_archive = col("file_name").isin([f"{uf}.zip" for uf in states])
    tagged = tag_source(
        archives, "uf", when(is_state_archive, file_stem("file_name", ".zip"))
    )
    return tagged.withColumn("member_name", key_to_path("uf", suffix=".dbf"))


def _locator_column(archives: DataFrame) -> str:
    return "path" if "path" in archives.columns else "archive_id"


def _mark_latest_candidates(archives: DataFrame) -> DataFrame:
    """Add the `wants_records` flag. It is always true for inline content, which avoids a join."""
    if "path" not in archives.columns:
        return archives.withColumn("wants_records", lit(True))
    latest = keep_last(archives, ["site_id", "file_name"], RECENCY_ORDER).selectExpr(
        "path", "1 AS mark"
    )
    flagged = archives.join(latest, "path", "left").withColumn(
        "wants_records", isnotnull("mark")
    )
    return distribute_work(flagged.drop("mark"))


def _quarantine_failures(archives: DataFrame, rejects: RejectLog) -> None:
    """Write failed archives to the reject log.

    The path is logged only for files with an unrecognized name (no `archive_id`), because a
    download gets a new path on every attempt.
    """
    path_expr = (
        "IF(archive_id IS NULL, path, NULL)"
        if "path" in archives.columns
        else "string(NULL)"
    )
    failures = archives.filter("status != 'ok'").withColumn("path", expr(path_expr))
    rejects.set_aside(
        "archives",
        failures.selectExpr(*_ARCHIVE_ID_COLUMNS, "path", "status AS reason"),
    )
