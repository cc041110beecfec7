"""Release calendars and deduplicated process entries.

A release, `(uf, released_at)`, is a full snapshot of a state. A process may have multiple records
in a release; its entry is the first by `rec_id`. Records are deduplicated to entries before
windowing, so a window over a process contains at most one row per release.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead, struct, when

from orebook.operators.dedup import keep_first
from orebook.operators.joins import lookup_join
from orebook.operators.missing import drop_incomplete, nan_to_null, sentinel_to_null
from orebook.register import PLACEHOLDER, PROCESS_KEY
from orebook.runtime import materialize

RELEASE_KEY = ("uf", "released_at")
ENTRY_KEY = (*RELEASE_KEY, *PROCESS_KEY)


def build_release_calendar(history: DataFrame) -> DataFrame:
    """Materialize each state's releases with their `previous_at` and `next_at` timestamps."""
    state_window = Window.partitionBy("uf").orderBy("released_at")
    releases = history.select(*RELEASE_KEY).distinct()
    return materialize(
        releases.withColumns(
            {
                "previous_at": lag("released_at").over(state_window),
                "next_at": lead("released_at").over(state_window),
            }
        )
    )


def get_latest_records(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the records of each state's latest release, deduplicating redelivered records."""
    latest_releases = calendar.filter("next_at IS NULL").select(*RELEASE_KEY)
    return lookup_join(history, latest_releases, RELEASE_KEY, "left_semi").distinct()


def get_release_entries(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the key and `columns` of each entry, replacing placeholders and NaN with null."""
    records = drop_incomplete(history, PROCESS_KEY).select(
        *ENTRY_KEY, "rec_id", *columns
    )
    entries = keep_first(records, ENTRY_KEY, ["rec_id"]).drop("rec_id")
    string_columns = [
        name for name, dtype in entries.dtypes if name in columns and dtype == "string"
    ]
    return nan_to_null(sentinel_to_null(entries, [PLACEHOLDER], string_columns))


def process_history_window() -> WindowSpec:
    """Return a window partitioned by process and state, ordered from oldest to newest release."""
    return Window.partitionBy(*PROCESS_KEY, "uf").orderBy("released_at")


def get_entries_with_neighbours(
    history: DataFrame, calendar: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join entries to the calendar and add `before` and `after` structs of `columns`.

    The structs hold the values from the previous and next release. Each is null if that release
    does not exist or does not contain the process.
    """
    window = process_history_window()
    values = struct(*columns)
    in_previous_release = lag("released_at").over(window) == col("previous_at")
    in_next_release = lead("released_at").over(window) == col("next_at")
    return lookup_join(
        get_release_entries(history, columns), calendar, RELEASE_KEY
    ).withColumns(
        {
            "before": when(in_previous_release, lag(values).over(window)),
            "after": when(in_next_release, lead(values).over(window)),
        }
    )
