"""Profile and store dBASE files with schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    inline,
    row_number,
    substring_index,
    transform,
)

from orebook.operators.columns import tag_source
from orebook.plans.ingest.archives import unpack_latest_archives
from orebook.register import OPTIONAL_FIELDS, SOURCE_FIELDS, STATES
from orebook.runtime import materialize
from orebook.sinks.partitions import save_partitioned
from orebook.sinks.rejects import RejectLog
from orebook.sources import dbase


def read_typed_cells(files: DataFrame, rejects: RejectLog) -> DataFrame:
    """Read all non-deleted cells of the (path, code_page) files, quarantining unreadable files."""
    headers = _read_validated_headers(files, rejects)
    return dbase.read_dbf_cells(headers, col("code_page")).drop("path", "code_page")


def store_source_fields(
    archives: DataFrame,
    files: DataFrame,
    output_dir: str,
    rejects: RejectLog,
    states: Sequence[str] = STATES,
) -> DataFrame:
    """Store the latest valid archives and readable standalone files by state, and read them back.

    `files` has (file_id, file_name, path, code_page). Each file's schema comes from its own header.
    Known register fields with a compatible type become columns; all other fields are preserved by
    name in `other_fields`, so schema drift causes no data loss.
    """
    schema = SOURCE_FIELDS | OPTIONAL_FIELDS
    columns = ["rec", "uf", *schema, dbase.OTHER_FIELDS]
    archive_records = unpack_latest_archives(archives, states, rejects).records(
        schema, strict=True
    )
    blocks = dbase.file_blocks(_read_validated_headers(files, rejects))
    tagged = tag_source(blocks, "uf", substring_index("file_name", ".", 1))
    file_records = dbase.decode_records(tagged, schema, col("code_page"), strict=True)
    records = archive_records.selectExpr(
        "'archive' AS source", "archive_id AS source_id", *columns
    ).union(file_records.selectExpr("'file'", "file_id", *columns))
    return save_partitioned(records, output_dir, "uf")


def _read_validated_headers(files: DataFrame, rejects: RejectLog) -> DataFrame:
    headers = materialize(dbase.read_headers(files))
    unreadable = headers.filter("problem IS NOT NULL")
    rejects.set_aside(
        "dbf_files", unreadable.selectExpr(*files.columns, "problem AS reason")
    )
    return headers


def schema_drift(files: DataFrame) -> DataFrame:
    """List each field's variants across the file headers and flag the most frequent one.

    Window partitions stay small because type, width and decimal count are one byte each.
    """
    frequency_window = Window.partitionBy("field_name").orderBy(
        desc("n_files"), desc("width"), desc("decimals"), "field_type"
    )
    variants = array_distinct(
        transform("fields", lambda field: field.dropFields("offset"))
    )
    return (
        dbase.read_headers(files)
        .select("file_id", inline(variants))
        .groupBy("field_name", "field_type", "width", "decimals")
        .agg(count("*").alias("n_files"), F.min("file_id").alias("first_file_id"))
        .withColumn("is_usual", row_number().over(frequency_window) == 1)
    )
