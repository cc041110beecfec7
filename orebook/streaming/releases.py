"""Streaming queries over state release records, which may arrive late or more than once."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, bool_or, col, expr, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from orebook.functions.text import key_to_string
from orebook.functions.times import seconds_between
from orebook.operators.columns import union_all
from orebook.operators.joins import lookup_join
from orebook.operators.missing import drop_incomplete, sentinel_to_null
from orebook.plans.claims.events import extract_dated_events
from orebook.register import FASES, PLACEHOLDER, PROCESS_KEY
from orebook.runtime import materialize
from orebook.streaming.dedup import deduplicate_stream
from orebook.streaming.tables import StreamTable

LATE_AFTER_SECONDS = 7 * 24 * 3600

_REGISTER_KEY = ("uf", *PROCESS_KEY)
_REGISTER_VALUES = ("released_at", "fase", "nome", "area_ha", "ult_evento")
_DAY_KEY = ("uf", "landed_on")
_DAILY_METRICS = {
    "n_records": "count(rec_id)",
    "n_repeats": "count_if(rec_id IS NULL) - count(rec_id)",
    "n_incomplete": "count_if(is_incomplete)",
    "n_late": "count_if(is_late)",
}


def start_current_register(
    records: DataFrame, table: StreamTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert, per state and process, the first record from the latest release containing it.

    Records without a process key are kept under a null key because they still show that a release
    exists. Read the table with `current_register`.
    """
    # Bitwise NOT reverses the sort order of `rec_id` without risking overflow.
    sort_key = struct("released_at", bitwise_not("rec_id"))
    latest_records = (
        records.groupBy(*_REGISTER_KEY)
        .agg(max_by(struct(*_REGISTER_VALUES), sort_key).alias("record"))
        .select(*_REGISTER_KEY, "record.*")
    )
    return table.start(latest_records, _REGISTER_KEY, interval)


def current_register(table: StreamTable) -> DataFrame:
    """Return each process's latest row; `is_listed` marks those in their state's latest release.

    The flag is computed on read, so a new release need not rewrite rows for delisted processes.
    """
    records = table.read()
    latest_releases = materialize(
        records.groupBy("uf").agg(F.max("released_at").alias("latest_at"))
    )
    return lookup_join(
        drop_incomplete(records, PROCESS_KEY), latest_releases, ["uf"]
    ).selectExpr(
        *_REGISTER_KEY, *_REGISTER_VALUES, "released_at = latest_at AS is_listed"
    )


def start_event_log(
    records: DataFrame, table: StreamTable, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated dated events to build a history, as releases carry only the latest."""
    events = extract_dated_events(records).select(
        *PROCESS_KEY, "event_date", "cod_ult", "desc_ult"
    )
    return table.start(deduplicate_stream(events), interval=interval)


def start_daily_quality(
    records: DataFrame, table: StreamTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert unique, duplicate, incomplete and late record counts per state and arrival date."""
    is_late = seconds_between("released_at", "landed_at") > LATE_AFTER_SECONDS
    deliveries = sentinel_to_null(records, [PLACEHOLDER], ["nome", "fase"]).select(
        "rec_id",
        "uf",
        col("landed_at").cast("date").alias("landed_on"),
        expr(
            "numero IS NULL OR ano IS NULL OR nome IS NULL OR fase IS NULL AS is_incomplete"
        ),
        is_late.alias("is_late"),
    )
    # Emit each unique record with its `rec_id`, plus every delivery with a null `rec_id`.
    combined = union_all([deduplicate_stream(deliveries), deliveries.select(*_DAY_KEY)])
    return table.start(
        combined,
        _DAY_KEY,
        interval,
        lambda batch_df: _accumulate_daily_metrics(batch_df, table),
    )


def _accumulate_daily_metrics(batch_df: DataFrame, table: StreamTable) -> DataFrame:
    """Add a micro-batch's counts to the stored totals and return only the affected rows."""
    batch_metrics = batch_df.groupBy(*_DAY_KEY).agg(
        *(expr(f"{agg_expr} AS {name}") for name, agg_expr in _DAILY_METRICS.items())
    )
    if not table.exists():
        return batch_metrics
    totals = [F.sum(name).alias(name) for name in _DAILY_METRICS]
    return (
        union_all([batch_metrics.withColumn("is_touched", lit(True)), table.read()])
        .groupBy(*_DAY_KEY)
        .agg(bool_or("is_touched").alias("is_touched"), *totals)
        .filter("is_touched")
        .drop("is_touched")
    )


def start_phase_alerts(
    records: DataFrame,
    processos: DataFrame,
    fases: DataFrame,
    table: StreamTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert the first time a published process has a phase or state not in `fases`."""
    observed_phases = (
        drop_incomplete(records, PROCESS_KEY)
        .filter(~col("fase").isin("", PLACEHOLDER))
        .withColumns({name: key_to_string(name) for name in PROCESS_KEY})
        .withColumnRenamed("uf", "estado")
        .select(*FASES.primary_key)
    )
    filter_unpublished = partial(_unpublished_phases, processos, fases)
    return table.start(
        deduplicate_stream(observed_phases),
        interval=interval,
        finish=filter_unpublished,
    )


def _unpublished_phases(
    processos: DataFrame, fases: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Return the batch rows that belong to a published process but are missing from `fases`.

    The published tables are first filtered to the batch's keys to avoid shuffling them in full.
    """
    candidates = materialize(batch_df)

    def get_matching_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return lookup_join(
            df.select(*keys), candidates.select(*keys), keys, "left_semi"
        ).distinct()

    unpublished = candidates.join(
        get_matching_keys(fases, FASES.primary_key),
        list(FASES.primary_key),
        "left_anti",
    )
    return unpublished.join(
        get_matching_keys(processos, PROCESS_KEY), list(PROCESS_KEY), "left_semi"
    )
