"""Queries on `listing_pages`, `stored_files` and `pages`."""

from pyspark.sql import DataFrame, SparkSession

from orebook.functions.markup import extract_html_text
from orebook.plans.ingest.archives import validate_archives
from orebook.plans.inputs import read_archives, read_pages
from orebook.plans.listings import manifest, monitoring, staleness
from orebook.runtime import repartition_small_scan
from orebook.sinks.rejects import RejectLog
from orebook.sources.tables import read_states, read_table


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain text of every fetched HTML page."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", extract_html_text("html").alias("plain_text"))


def listing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modification time per listing page and state, quarantining invalid pages."""
    pages = read_pages(spark, data_dir)
    listings = manifest.validate_listings(
        pages, read_states(spark, data_dir), RejectLog(spark)
    )
    return manifest.listing_manifest(listings)


def manifest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of each listing page as a JSON object."""
    return manifest.manifest_to_json(
        _read_listings(spark, data_dir, read_states(spark, data_dir))
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load time per site and state, in the listings' time zone."""
    stored_files = read_table(spark, data_dir, "stored_files")
    return staleness.file_inventory(stored_files, read_states(spark, data_dir))


def stale_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states whose listed archive is newer than the stored copy, with its URL."""
    return staleness.stale_states(*_read_manifest_and_inventory(spark, data_dir))


def stale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stale states per site and flag the sites that need a refresh."""
    return staleness.count_stale(*_read_manifest_and_inventory(spark, data_dir))


def listing_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each archive is republished, to guide the refresh schedule."""
    listings = _read_listings(spark, data_dir, read_states(spark, data_dir))
    return monitoring.listing_cadence(manifest.listing_manifest(listings))


def missed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive versions that appeared in a listing but have no valid download."""
    states = read_states(spark, data_dir)
    entries = manifest.listing_manifest(_read_listings(spark, data_dir, states))
    archives = validate_archives(read_archives(spark, data_dir), states)
    return monitoring.missed_downloads(entries, archives)


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a site returned no valid listing, and flag the ongoing ones."""
    return monitoring.site_outages(
        _read_listings(spark, data_dir, read_states(spark, data_dir))
    )


def _read_listings(spark: SparkSession, data_dir: str, states: list[str]) -> DataFrame:
    return manifest.parse_listings(read_pages(spark, data_dir), states)


def _read_manifest_and_inventory(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    states = read_states(spark, data_dir)
    entries = manifest.latest_manifest(_read_listings(spark, data_dir, states))
    return entries, staleness.file_inventory(
        read_table(spark, data_dir, "stored_files"), states
    )
