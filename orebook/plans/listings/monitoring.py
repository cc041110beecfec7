"""Monitor publishing cadence, missed downloads and site outages from the listing history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    isnull,
    lag,
    max_by,
    struct,
    try_divide,
    when,
    year,
)

from orebook.functions.times import seconds_between
from orebook.operators.joins import lookup_join
from orebook.operators.sequences import forward_fill
from orebook.register import ARCHIVE_KEY, VERSION_KEY
from orebook.runtime import materialize

SECONDS_PER_HOUR = 3600


def listing_cadence(manifest: DataFrame) -> DataFrame:
    """Compute the version count and the gaps between versions for each site and state.

    Gaps are computed within each year and then between years. Timestamps have minute precision, so
    a window partition has at most one row per minute of the year, regardless of fetch frequency.
    """
    within_year = Window.partitionBy(*ARCHIVE_KEY, "year").orderBy("modified_at")
    across_years = Window.partitionBy(*ARCHIVE_KEY).orderBy("year")
    yearly_stats = (
        manifest.groupBy(*VERSION_KEY)
        .agg(count("*").alias("n_pages"))
        .withColumn("year", year("modified_at"))
        .withColumn(
            "gap", seconds_between(lag("modified_at").over(within_year), "modified_at")
        )
        .groupBy(*ARCHIVE_KEY, "year")
        .agg(
            F.sum("n_pages").alias("n_pages"),
            count("*").alias("n_versions"),
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("last_at"),
            F.max("gap").alias("gap"),
        )
        .withColumn(
            "year_gap", seconds_between(lag("last_at").over(across_years), "first_at")
        )
    )
    span_seconds = seconds_between(F.min("first_at"), F.max("last_at"))
    return yearly_stats.groupBy(*ARCHIVE_KEY).agg(
        F.sum("n_pages").alias("n_pages"),
        F.sum("n_versions").alias("n_versions"),
        F.max("last_at").alias("latest_at"),
        try_divide(span_seconds / SECONDS_PER_HOUR, F.sum("n_versions") - 1).alias(
            "mean_gap_hours"
        ),
        (F.max(greatest("gap", "year_gap")) / SECONDS_PER_HOUR).alias("max_gap_hours"),
    )


def missed_downloads(manifest: DataFrame, validated_archives: DataFrame) -> DataFrame:
    """Find listed versions with no valid download, along with the status of the last attempt."""
    listed_versions = manifest.groupBy(*VERSION_KEY).agg(
        F.min("fetched_at").alias("first_listed_at")
    )
    attempts = validated_archives.groupBy(*VERSION_KEY).agg(
        count("*").alias("n_attempts"),
        max_by("status", "archive_id").alias("last_status"),
        bool_or(col("status") == "ok").alias("arrived"),
    )
    return (
        listed_versions.join(attempts, list(VERSION_KEY), "left")
        .filter("arrived IS NOT TRUE")
        .drop("arrived")
        .fillna({"n_attempts": 0, "last_status": "absent"})
    )


def site_outages(listings: DataFrame) -> DataFrame:
    """Find outages: runs of consecutive fetches in which a site returned no valid listing.

    A refresh falls back on the last valid page, so such a site looks current while it goes stale.
    Each outage is keyed by the preceding successful fetch, and `is_ongoing` if none has followed.
    """
    order = ["fetched_at", "page_id"]
    fetches = materialize(listings.select("site_id", *order, "reason"))
    successful_fetch = when(isnull("reason"), struct(*order))
    fetch_date = col("fetched_at").cast("date")
    outages = (
        forward_fill(
            fetches,
            "last_good",
            successful_fetch,
            ["site_id"],
            order,
            period=fetch_date,
        )
        .filter("reason IS NOT NULL")
        .groupBy("site_id", "last_good")
        .agg(
            F.min(struct(*order)).alias("first"),
            F.max("fetched_at").alias("last_failed_at"),
            count("*").alias("n_fetches"),
        )
    )
    latest_success = fetches.groupBy("site_id").agg(
        F.max(successful_fetch).alias("newest_good")
    )
    return lookup_join(outages, latest_success, ["site_id"]).selectExpr(
        "site_id",
        "first.page_id AS first_page_id",
        "first.fetched_at AS first_failed_at",
        "last_failed_at",
        "n_fetches",
        "last_good.fetched_at AS last_good_at",
        "last_good <=> newest_good AS is_ongoing",
    )
