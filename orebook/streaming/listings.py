"""Streaming queries over listing pages and the resulting archive downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from orebook.functions.text import file_stem
from orebook.functions.times import seconds_between
from orebook.operators.columns import union_all
from orebook.plans.listings.manifest import listing_manifest, parse_listings
from orebook.register import ARCHIVE_KEY, STATES, VERSION_KEY
from orebook.streaming.tables import StreamTable


def start_current_manifest(
    pages: DataFrame,
    table: StreamTable,
    states: Sequence[str] = STATES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the most recently fetched listing for each site and state."""
    latest_listings = (
        listing_manifest(parse_listings(pages, states))
        .groupBy(*ARCHIVE_KEY)
        .agg(F.max(struct("fetched_at", "page_id", "modified_at")).alias("page"))
        .select(*ARCHIVE_KEY, "page.page_id", "page.fetched_at", "page.modified_at")
    )
    return table.start(latest_listings, ARCHIVE_KEY, interval)


def start_download_lag(
    pages: DataFrame,
    landings: DataFrame,
    table: StreamTable,
    states: Sequence[str] = STATES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each version's lag in seconds from first listing to landing.

    Only versions that have been listed and have landed are emitted. A stream-stream join would
    buffer every page and archive and produce every matching pair. Instead, both streams are
    unioned into one aggregation, whose state is two timestamps per version.
    """
    listed = listing_manifest(parse_listings(pages, states)).select(
        *VERSION_KEY, "fetched_at"
    )
    landed = landings.withColumn("uf", file_stem("file_name", ".zip"))
    lags = (
        union_all([listed, landed.select(*VERSION_KEY, "landed_at")])
        .groupBy(*VERSION_KEY)
        .agg(
            F.min("fetched_at").alias("first_listed_at"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .withColumn(
            "lag_seconds", seconds_between("first_listed_at", "first_landed_at")
        )
        .filter("lag_seconds IS NOT NULL")
    )
    return table.start(lags, VERSION_KEY, interval)
