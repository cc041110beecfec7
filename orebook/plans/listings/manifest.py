"""Parse HTML directory listings into a manifest of each state archive's modification time."""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    col,
    element_at,
    exists,
    format_string,
    inline,
    inline_outer,
    instr,
    isnotnull,
    isnull,
    left,
    lit,
    max_by,
    regexp_extract_all,
    reverse,
    size,
    struct,
    substring,
    transform,
    when,
)

from orebook.functions import ColumnOrName
from orebook.functions.markup import extract_html_text
from orebook.functions.text import squeeze_spaces, text_after_marker
from orebook.functions.times import parse_listing_time
from orebook.register import STATES
from orebook.runtime import materialize
from orebook.sinks.rejects import RejectLog
from orebook.storage import child_names

# Entries begin after the MARKER link. ENTRY_PATTERN matches one entry: time, size and file name.
# Digits are ASCII, but the separator after the time may be any whitespace, e.g. a no-break space.
MARKER = "[To Parent Directory]"
ENTRY_PATTERN = r"(?d)(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2} (?:AM|PM))\p{IsWhite_Space}?[0-9]+ ([A-Z]{2}).zip"

_PAGE_COLUMNS = ("page_id", "site_id", "url", "fetched_at")
_FETCH_KEY = ["page_id", "fetched_at"]
_PARSED_SCHEMA = (
    "page_id bigint, site_id bigint, url string, fetched_at timestamp_ntz, "
    "entries array<struct<uf string, modified_at timestamp_ntz>>, reason string"
)


def listing_text(html: ColumnOrName) -> Column:
    """Extract the entries as whitespace-normalized text, or null if the page is not a listing."""
    return squeeze_spaces(text_after_marker(extract_html_text(html), MARKER))


def parse_listings(pages: DataFrame, states: Sequence[str] = STATES) -> DataFrame:
    """Replace each page's `html` with its parsed `entries`, or a rejection `reason` if invalid.

    Entries are (uf, modified_at) in order of first occurrence; for a duplicated state, the last
    listed timestamp is used. Parsing is row-wise, so it needs no shuffle and works on both batch
    and streaming DataFrames.
    """
    matches = regexp_extract_all(listing_text("html"), lit(ENTRY_PATTERN), 0)
    reason = (
        when(~col("has_html"), "no_answer")
        .when(isnull("entries"), "no_marker")
        .when(size("entries") == 0, "no_entries")
        .when(exists("entries.uf", lambda uf: ~uf.isin(*states)), "unknown_state")
        .when(exists("entries.modified_at", isnull), "impossible_time")
    )
    return (
        pages.select(
            *_PAGE_COLUMNS,
            isnotnull("html").alias("has_html"),
            matches.alias("matches"),
        )
        .withColumn("codes", transform("matches", _entry_code))
        .withColumn("entries", transform(array_distinct("codes"), _last_entry))
        .withColumn("reason", reason)
        .select(
            *_PAGE_COLUMNS,
            when(isnull("reason"), col("entries")).alias("entries"),
            "reason",
        )
    )


def _entry_code(match: Column) -> Column:
    return substring(match, -len("AC.zip"), len("AC"))


def _last_entry(uf: Column) -> Column:
    """Return (uf, modified_at) from the state's last occurrence in the page's `matches`."""
    position_from_end = array_position(reverse("codes"), uf).cast("int")
    match = element_at("matches", -position_from_end)
    # The timestamp ends at the entry's first "M", which belongs to AM or PM.
    listed_time = left(match, instr(match, "M"))
    return struct(uf.alias("uf"), parse_listing_time(listed_time).alias("modified_at"))


def validate_listings(
    pages: DataFrame, states: Sequence[str], rejects: RejectLog
) -> DataFrame:
    """Materialize the result of `parse_listings` and write invalid pages to the reject log."""
    listings = materialize(parse_listings(pages, states))
    rejects.set_aside("pages", listings.filter("reason IS NOT NULL").drop("entries"))
    return listings


def validate_listings_cached(
    pages: DataFrame, states: Sequence[str], rejects: RejectLog, cache_root: str
) -> DataFrame:
    """Run `validate_listings`, caching results under `cache_root` so each page is parsed once.

    Results depend on the set of valid states, so each set has its own cache subdirectory.
    """
    cache_dir = f"{cache_root}/{crc32(' '.join(sorted(states)).encode()):08x}"
    if not child_names(cache_dir):
        listings = validate_listings(pages, states, rejects)
        listings.write.mode("append").parquet(cache_dir)
        return listings
    reader = pages.sparkSession.read.schema(_PARSED_SCHEMA)
    fetch_keys = pages.select(*_FETCH_KEY)
    cache_misses = materialize(
        fetch_keys.join(reader.parquet(cache_dir), _FETCH_KEY, "left_anti")
    )
    if not cache_misses.isEmpty():
        new_pages = pages.join(cache_misses, _FETCH_KEY, "left_semi")
        validate_listings(new_pages, states, rejects).write.mode("append").parquet(
            cache_dir
        )
    return reader.parquet(cache_dir).join(fetch_keys, _FETCH_KEY, "left_semi")


def listing_manifest(listings: DataFrame) -> DataFrame:
    """Explode parsed listings into one row per page and listed state."""
    entries = listings.select(
        "page_id", "site_id", "fetched_at", inline_outer("entries")
    )
    # A plain `inline` would make Spark infer a filter that parses every page again.
    return entries.filter("uf IS NOT NULL")


def latest_manifest(listings: DataFrame) -> DataFrame:
    """Return (site_id, page_id, url, uf, modified_at) rows from each site's latest valid page.

    A site with no valid page gets one row in which every column except `site_id` is null.
    """
    recency_key = when(isnull("reason"), struct("fetched_at", "page_id"))
    latest_page = max_by(struct("page_id", "url", "entries"), recency_key)
    return (
        listings.groupBy("site_id")
        .agg(latest_page.alias("page"))
        .select("site_id", "page.page_id", "page.url", inline_outer("page.entries"))
    )


def manifest_to_json(listings: DataFrame) -> DataFrame:
    """Serialize each valid page's manifest as a state-to-timestamp JSON object, for a run log."""
    json_entries = transform(
        "entries",
        lambda entry: format_string(
            '"%s": "%s"', entry.uf, entry.modified_at.cast("string")
        ),
    )
    summary = struct(
        size("entries").cast("bigint").alias("n_states"),
        format_string("{%s}", array_join(json_entries, ", ")).alias("manifest"),
    )
    return listings.select("page_id", inline(when(isnull("reason"), array(summary))))
