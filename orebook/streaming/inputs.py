"""Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from orebook.runtime import task_count

LISTING_PAGES_SCHEMA = (
    "page_id bigint, site_id bigint, url string, fetched_at timestamp_ntz, http_status int, "
    "html string"
)
ARCHIVE_LANDINGS_SCHEMA = (
    "archive_id bigint, site_id bigint, file_name string, modified_at timestamp_ntz, "
    "landed_at timestamp_ntz"
)
RELEASE_RECORDS_SCHEMA = (
    "rec_id bigint, uf string, released_at timestamp_ntz, landed_at timestamp_ntz, "
    "numero bigint, ano bigint, area_ha double, fase string, ult_evento string, nome string, "
    "subs string, uso string"
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_BINARY_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files arriving under `folder`, including subdirectories."""
    return _read_stream(spark, "parquet", folder, schema, max_files_per_trigger)


def read_path_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the `path` of each non-empty file arriving under `folder`, without reading content."""
    return _read_stream(
        spark, "binaryFile", folder, _BINARY_FILES_SCHEMA, max_files_per_trigger
    ).select("path")


def _read_stream(
    spark: SparkSession,
    file_format: str,
    folder: str,
    schema: str,
    max_files_per_trigger: int | None,
) -> DataFrame:
    # By default, Spark skips files more than a week older than the newest file it has seen.
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = max_files_per_trigger
    return _with_limited_listing_parallelism(spark).readStream.load(
        folder, file_format, schema, **options
    )


def _with_limited_listing_parallelism(spark: SparkSession) -> SparkSession:
    """Cap listing parallelism, unless already configured, to avoid one task per new file.

    Uses a cloned session because streams read the setting on every micro-batch, so a temporary
    override would not work.
    """
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is not None:
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(_LISTING_PARALLELISM_SETTING, task_count(spark))
    return cloned_session
