"""Queries that each apply one operator or expression to the full table it processes in the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    substring_index,
    when,
)

from orebook.functions import aggregates, encoding, text, times
from orebook.functions.markup import extract_html_text
from orebook.operators import columns, dedup, joins, missing, patterns
from orebook.plans.claims.events import EVENT_PATTERN
from orebook.plans.claims.queries import summarize_processes
from orebook.plans.claims.summary import CLAIM_ORDER
from orebook.plans.inputs import read_pages, read_raw
from orebook.plans.listings.manifest import ENTRY_PATTERN, MARKER, listing_text
from orebook.register import (
    CLAIM_KEY,
    LEGAL_AMAZON,
    LISTING_ZONE,
    PLACEHOLDER,
    PROCESS_KEY,
    REQUIRED_FIELDS,
    SOURCE_FIELDS,
)
from orebook.runtime import scratch_folder, repartition_small_scan
from orebook.sinks import partitions
from orebook.sources import dbase
from orebook.sources.tables import read_table


def text_after_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the section of each listing page's text that contains its entries."""
    listing = text.text_after_marker(extract_html_text("html"), MARKER)
    return read_pages(spark, data_dir).select("page_id", listing.alias("listing"))


def squeeze_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse padding in the listing text to produce the input for the entry regex."""
    return read_pages(spark, data_dir).select(
        "page_id", listing_text("html").alias("listing")
    )


def extract_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all raw entries from each listing page, including duplicates and unknown codes."""
    listings = squeeze_spaces(spark, data_dir)
    return patterns.extract_all(
        listings, "listing", ENTRY_PATTERN, ["listed_time", "uf"]
    )


def keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate entries by page and state code, keeping the last occurrence."""
    return dedup.keep_last(
        extract_all(spark, data_dir), ["page_id", "uf"], ["position"]
    )


def parse_listing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's timestamp. Invalid timestamps become null."""
    modified_at = times.parse_listing_time("listed_time")
    return extract_all(spark, data_dir).withColumn("modified_at", modified_at)


def epoch_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the epoch time of each stored file record to the listing time zone."""
    written_at = times.epoch_to_local("ctime_s", LISTING_ZONE)
    return read_table(spark, data_dir, "stored_files").withColumn(
        "written_at", written_at
    )


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the standalone dBASE files, overwriting `uf` with the state from the file name."""
    blocks = _read_dbf_blocks(spark, data_dir)
    records = dbase.decode_records(
        blocks, {"numero": "bigint", "uf": "string"}, col("code_page")
    )
    tagged = columns.tag_source(records, "uf", substring_index("file_name", ".", 1))
    return tagged.select("file_id", "rec", "numero", "uf")


def key_to_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each archive's member name and CSV export path from its state code."""
    state_code = text.file_stem("file_name", ".zip")
    return read_table(spark, data_dir, "claim_archives").select(
        "archive_id",
        text.key_to_path(state_code, suffix=".dbf").alias("member_name"),
        text.key_to_path(state_code, "export/", ".csv").alias("export_path"),
    )


def decode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each dBASE file's text cells with its declared code page and count encoding errors.

    A cell is undecodable if its decoded text contains U+FFFD, and garbled if it is UTF-8 decoded
    as ISO-8859-1. A valid file has neither. `example` is the minimum value among those cells, or
    the file's maximum text value if there are none.
    """
    cells = dbase.decode_cells(_read_dbf_blocks(spark, data_dir), col("code_page"))
    is_undecodable = col("text_value").contains("\N{REPLACEMENT CHARACTER}")
    is_garbled = isnotnull(encoding.repair_mojibake("text_value"))
    min_invalid_value = F.min(when(is_undecodable | is_garbled, col("text_value")))
    return (
        cells.filter("field_type = 'C'")
        .groupBy("file_id", "code_page")
        .agg(
            count("*").alias("n_cells"),
            count_if(is_undecodable).alias("n_undecodable"),
            count_if(is_garbled).alias("n_garbled"),
            coalesce(min_invalid_value, F.max("text_value")).alias("example"),
        )
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw columns used by the cleaning step."""
    return columns.select_columns(
        read_raw(spark, data_dir), ["rec_id", "uf", *SOURCE_FIELDS]
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw state column to its published name."""
    return columns.rename_columns(read_raw(spark, data_dir), {"uf": "estado"})


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the raw columns that are never published."""
    return columns.drop_columns(read_raw(spark, data_dir), ["ult_evento", "poligono"])


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the source's missing-value placeholder with null in the raw records."""
    return missing.sentinel_to_null(read_raw(spark, data_dir), [PLACEHOLDER])


def na_tokens_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings and tokens such as `N/A` with null in the raw records."""
    return missing.na_tokens_to_null(read_raw(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw records that are missing a required value, treating placeholders as null."""
    return missing.drop_incomplete(sentinel_to_null(spark, data_dir), REQUIRED_FIELDS)


def key_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw record's process key to its published string format."""
    key_columns = [text.key_to_string(name).alias(name) for name in PROCESS_KEY]
    return read_raw(spark, data_dir).select("rec_id", *key_columns)


def extract_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the event regex's capture groups from each raw record, without validation."""
    names = ["cod_ult", "desc_ult", "dia", "mes"]
    events = patterns.extract_groups(
        read_raw(spark, data_dir), "ult_evento", EVENT_PATTERN, names
    )
    return events.select("rec_id", *names)


def attach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each process's current summary with its row count in `db_fases`."""
    fases = read_table(spark, data_dir, "db_fases")
    phase_counts = fases.groupBy(*PROCESS_KEY).agg(
        count("*").alias("n_published_fases")
    )
    return joins.attach_columns(
        summarize_processes(spark, data_dir), phase_counts, PROCESS_KEY
    )


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by process, phase and state, keeping the first even if incomplete."""
    return dedup.keep_first(read_raw(spark, data_dir), CLAIM_KEY, ["rec_id"])


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each process's first non-null holder, substance and use from the raw records."""
    names = ("nome", "subs", "uso")
    agg_exprs = [
        aggregates.first_non_null(name, CLAIM_ORDER).alias(name) for name in names
    ]
    return read_raw(spark, data_dir).groupBy(*PROCESS_KEY).agg(*agg_exprs)


def sum_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the area of each process's raw records."""
    total_area = aggregates.sum_or_zero("area_ha").alias("area_ha")
    return read_raw(spark, data_dir).groupBy(*PROCESS_KEY).agg(total_area)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union current and historical records by column name."""
    tables = ("raw_claims", "claim_history")
    return columns.union_all(read_table(spark, data_dir, name) for name in tables)


def read_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw records partitioned by state and read back only the Legal Amazon states."""
    store_path = scratch_folder(spark, "raw")
    partitions.overwrite_partitions(read_raw(spark, data_dir), store_path, "uf")
    return partitions.read_partitions(spark, store_path, "uf", LEGAL_AMAZON)


def _read_dbf_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    files = repartition_small_scan(read_table(spark, data_dir, "dbf_files"))
    return dbase.content_blocks(files.withColumnRenamed("dbf_bytes", "content"))
