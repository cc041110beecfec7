"""Change feeds and validity periods, derived from successive full releases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from orebook.functions.aggregates import sum_or_zero
from orebook.functions.text import concat_matching_labels
from orebook.operators.joins import lookup_join
from orebook.plans.history.releases import (
    ENTRY_KEY,
    RELEASE_KEY,
    process_history_window,
    get_entries_with_neighbours,
    build_release_calendar,
    get_release_entries,
)
from orebook.register import PROCESS_KEY

COMPARED_COLUMNS = ("area_ha", "fase", "ult_evento", "nome", "subs", "uso")
VERSIONED_COLUMNS = ("fase", "nome", "area_ha")


def release_changes(history: DataFrame) -> DataFrame:
    """Return the processes `added`, `removed` or `changed` between consecutive releases.

    Each entry emits both its own addition or change and its removal from the next release, so a
    single window replaces a full outer join of consecutive releases.
    """
    before = col("before")
    changed = col("changed")
    changed_columns = concat_matching_labels(
        {name: ~col(name).eqNullSafe(before[name]) for name in COMPARED_COLUMNS}
    )
    current_change_kind = when(before.isNull(), "added").when(
        changed.isNotNull(), "changed"
    )
    next_change_kind = when(isnull("after"), "removed")
    changes = array(
        _build_change_record(
            "previous_at", "released_at", current_change_kind, changed
        ),
        _build_change_record("released_at", "next_at", next_change_kind, lit(None)),
    )
    return (
        get_entries_with_neighbours(
            history, build_release_calendar(history), COMPARED_COLUMNS
        )
        .withColumn("changed", when(before.isNotNull(), changed_columns))
        .select("uf", *PROCESS_KEY, inline(changes))
        .filter(
            "change_kind IS NOT NULL AND released_at IS NOT NULL AND previous_at IS NOT NULL"
        )
        .select(*ENTRY_KEY, "previous_at", "change_kind", "changed_columns")
    )


def _build_change_record(
    from_col: str, to_col: str, kind: Column, changed_columns: Column
) -> Column:
    """Build a struct for a change between the release timestamps in `from_col` and `to_col`."""
    return struct(
        col(from_col).alias("previous_at"),
        col(to_col).alias("released_at"),
        kind.alias("change_kind"),
        changed_columns.alias("changed_columns"),
    )


def process_versions(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of phase, holder and area per process and state.

    A version is valid from its first release until the release that changes or removes it.
    `valid_to` is null for current versions.
    """
    is_new_version = ~col("before").eqNullSafe(struct(*VERSIONED_COLUMNS))
    valid_from = F.max(when(is_new_version, col("released_at"))).over(
        process_history_window()
    )
    return (
        get_entries_with_neighbours(
            history, build_release_calendar(history), VERSIONED_COLUMNS
        )
        .withColumn("valid_from", valid_from)
        .groupBy("uf", *PROCESS_KEY, "valid_from", *VERSIONED_COLUMNS)
        .agg(
            max_by("next_at", "released_at").alias("valid_to"),
            count("*").alias("n_releases"),
        )
        .select(
            "uf",
            *PROCESS_KEY,
            "valid_from",
            "valid_to",
            *VERSIONED_COLUMNS,
            "n_releases",
        )
    )


def holder_transfers(history: DataFrame) -> DataFrame:
    """Return holder changes between consecutive releases where both names are non-empty."""
    return (
        get_entries_with_neighbours(
            history, build_release_calendar(history), ["nome", "area_ha"]
        )
        .filter("nome != '' AND before.nome != '' AND nome != before.nome")
        .selectExpr(
            *ENTRY_KEY, "before.nome AS from_nome", "nome AS to_nome", "area_ha"
        )
    )


def register_as_of(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute process count and total area by state and phase as of the start of each day.

    Dates are matched against the release calendar to avoid duplicating records per date. Records
    from unneeded releases are filtered out before the first shuffle.
    """
    as_of = explode(lit([day.isoformat() for day in days]).cast("array<date>"))
    midnight = "CAST(as_of AS timestamp_ntz)"
    effective_releases = (
        build_release_calendar(history)
        .withColumn("as_of", as_of)
        .filter(
            f"released_at < {midnight} AND (next_at IS NULL OR next_at >= {midnight})"
        )
        .select(*RELEASE_KEY, "as_of")
    )
    records = lookup_join(history, effective_releases, RELEASE_KEY, "left_semi")
    totals = (
        get_release_entries(records, ["fase", "area_ha"])
        .filter("fase IS NOT NULL")
        .groupBy(*RELEASE_KEY, "fase")
        .agg(count("*").alias("n_processes"), sum_or_zero("area_ha").alias("area_ha"))
    )
    totals_by_date = totals.join(effective_releases, list(RELEASE_KEY))
    return totals_by_date.select(
        "as_of", "uf", "fase", "released_at", "n_processes", "area_ha"
    )
