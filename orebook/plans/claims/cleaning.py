"""Clean and deduplicate raw records to one row per process, phase and state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orebook.functions.text import key_to_string
from orebook.operators.columns import lowercase_columns, select_columns
from orebook.operators.dedup import keep_first
from orebook.operators.missing import drop_incomplete, nan_to_null, sentinel_to_null
from orebook.plans.claims.events import split_event
from orebook.register import (
    CLAIM_KEY,
    CLEAN_FIELDS,
    PLACEHOLDER,
    PROCESS_KEY,
    REQUIRED_FIELDS,
    SOURCE_FIELDS,
)
from orebook.sinks.csv_files import write_csv_per_key


def clean_claims(
    raw: DataFrame, order: Sequence[str] = ("rec_id",), within: Sequence[str] = ()
) -> DataFrame:
    """Replace placeholders with null, drop incomplete records, deduplicate and parse events.

    The first record per key is kept, sorted by the `order` columns, which define source order.
    `within` adds columns, such as the site, to the deduplication key. Both sets of columns are
    included in the output. Input column names are case-insensitive, and a missing column raises
    an error.
    """
    records = select_columns(
        lowercase_columns(raw), [*SOURCE_FIELDS, "uf", *within, *order]
    )
    normalized = nan_to_null(sentinel_to_null(records, [PLACEHOLDER]))
    deduped = keep_first(
        drop_incomplete(normalized, REQUIRED_FIELDS), [*CLAIM_KEY, *within], order
    )
    return (
        split_event(deduped)
        .withColumns({name: key_to_string(name) for name in PROCESS_KEY})
        .select(*CLEAN_FIELDS, *within, *order)
    )


def export_clean_csv(
    clean: DataFrame,
    folder: str,
    order: Sequence[str] = ("rec_id",),
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Write `<folder>/<uf>.csv` for each of `states` (default: all); return the files written."""
    return write_csv_per_key(clean, folder, "uf", order, list(CLEAN_FIELDS), states)
