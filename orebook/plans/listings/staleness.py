"""Detect stale states by comparing site listings with the stored files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, isnotnull, regexp_extract

from orebook.functions.text import file_name, file_stem, key_to_path
from orebook.functions.times import epoch_to_local
from orebook.operators.dedup import keep_first
from orebook.operators.joins import stale_partitions, with_stale_reason
from orebook.register import ARCHIVE_KEY, LISTING_ZONE, STATES
from orebook.sources.files import list_files


def list_stored_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the files of a `<site_id>/<uf>.parquet` store in the schema `file_inventory` expects."""
    site_id = regexp_extract("path", r"/(\d+)/[^/]+$", 1).try_cast("bigint")
    files = (
        list_files(spark, store_dir)
        .withColumn("site_id", site_id)
        .filter("site_id IS NOT NULL")
    )
    return files.selectExpr(
        "site_id", "path AS file_path", "mtime_s AS ctime_s", "n_bytes"
    )


def file_inventory(
    stored_files: DataFrame,
    states: Sequence[str] = STATES,
    time_zone: str = LISTING_ZONE,
) -> DataFrame:
    """Return the latest load time per site and state, in the listings' time zone.

    Only files named `<uf>.parquet` are considered, which excludes temporary and misnamed files.
    """
    with_state = stored_files.withColumn(
        "uf", file_stem(file_name("file_path"), ".parquet")
    )
    valid_files = with_state.filter(col("uf").isin(*states) & isnotnull("ctime_s"))
    latest = keep_first(valid_files, ARCHIVE_KEY, [desc("ctime_s"), "file_path"])
    loaded_at = epoch_to_local("ctime_s", time_zone)
    return latest.select(*ARCHIVE_KEY, "file_path", loaded_at.alias("loaded_at"))


def stale_states(manifest: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the states in a `latest_manifest` that need downloading, with the reason and URL."""
    stale = stale_partitions(manifest.filter("uf IS NOT NULL"), inventory, ARCHIVE_KEY)
    archive_url = key_to_path("uf", col("url"), ".zip").alias("archive_url")
    return stale.select(*ARCHIVE_KEY, "modified_at", "loaded_at", "reason", archive_url)


def count_stale(manifest: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count listed and stale states per site in a `latest_manifest`, and flag sites to refresh."""
    return (
        with_stale_reason(manifest, inventory, ARCHIVE_KEY)
        .groupBy("site_id", "page_id")
        .agg(
            count("uf").alias("n_listed"),
            expr("count_if(uf IS NOT NULL AND reason IS NOT NULL) AS n_stale"),
        )
        .withColumn("needs_run", col("n_stale") > 0)
    )
