"""Distributed reader for dBASE III files.

Records are fixed-width, so each file is split by size into ranges that are read in parallel.
Python only parses the header and emits blocks of complete records. Spark expressions filter out
deleted records and slice, decode and cast the fields, so unused fields are pruned.
"""

import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    map_from_arrays,
    regexp_replace,
    rtrim,
    substring,
    transform,
    when,
)

from orebook.functions.encoding import LATIN_1, decode_text
from orebook.functions.text import parse_decimal, parse_integer
from orebook.runtime import distribute_work
from orebook.sources.files import (
    BLOCK_SCHEMA,
    MAX_SPLIT_BYTES,
    Chunk,
    as_block,
    explode_blocks,
    one_row,
    open_source,
    flat_map_files,
    source_column,
    split_size,
)

VERSION = 3
# Values of the deletion flag, the first byte of each record.
LIVE, DELETED = b" ", b"*"
BLOCK_BYTES = 1 << 20

_END_OF_FIELDS = b"\r"
# A header is a preamble and one descriptor per field, all of the same size.
_PREAMBLE_FORMAT = "<B3xIHH20x"
_DESCRIPTOR_FORMAT = "<11sc4xBB14x"
_PART_BYTES = 32
# The header length is stored in two bytes.
_MAX_HEADER_BYTES = 0xFFFF

_FIELDS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "field_name": pa.string(),
            "field_type": pa.string(),
            "width": pa.int32(),
            "decimals": pa.int32(),
            "offset": pa.int32(),
        }
    )
)
_HEADER_SCHEMA = pa.schema(
    {
        "fields": _FIELDS_ARROW_TYPE,
        "n_records": pa.int64(),
        "record_length": pa.int32(),
        "problem": pa.string(),
    }
)
# A block of records plus its file's field descriptors.
DBF_BLOCK_SCHEMA = BLOCK_SCHEMA.append(pa.field("fields", _FIELDS_ARROW_TYPE))

# Maps each `read_dbf_cells` value column to its Spark type and dBASE type code. An N field with
# decimals is treated as F.
_VALUE_COLUMNS = {
    "text_value": ("string", "C"),
    "long_value": ("bigint", "N"),
    "double_value": ("double", "F"),
    "date_value": ("date", "D"),
    "bool_value": ("boolean", "L"),
}
# The dBASE type codes compatible with each Spark type.
_FIELD_TYPES = {
    "string": "C",
    "bigint": "NF",
    "double": "NF",
    "date": "D",
    "boolean": "L",
}

# Map column holding the fields that do not match the schema, keyed by field name.
OTHER_FIELDS = "other_fields"


class TruncatedFileError(Exception):
    """Raised when a file has fewer complete records than its header declares."""


class Field(NamedTuple):
    """A field descriptor, including the field's byte offset within a record."""

    field_name: str
    field_type: str
    width: int
    decimals: int
    offset: int


class Layout(NamedTuple):
    """The file layout parsed from a dBASE header."""

    header_length: int
    n_records: int
    record_length: int
    fields: list[Field]

    @property
    def is_consistent(self) -> bool:
        """Whether the deletion flag and all fields fit within the record length."""
        return sum(field.width for field in self.fields) < self.record_length

    def by_name(self) -> dict[str, Field]:
        """Return the fields keyed by lowercase name, keeping the last of any duplicates."""
        return {field.field_name: field for field in self.fields}

    def offset_of(self, record_index: int) -> int:
        """Return the byte offset in the file of the record at a 0-based index."""
        return self.header_length + record_index * self.record_length


def read_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's header metadata, and a `problem` code if its records cannot be read.

    `problem` is `bad_header`, `bad_layout` or `cut_short`. `fields` is null for `bad_header`.
    """
    if source_column(files_df) == "path":
        return flat_map_files(
            distribute_work(files_df), _read_header, ["path"], _HEADER_SCHEMA
        )
    header = substring("content", 1, _MAX_HEADER_BYTES)
    raw_headers_df = files_df.withColumns(
        {"_size": length("content"), "content": header}
    )
    return flat_map_files(
        raw_headers_df,
        _read_header,
        ["content", "_size"],
        _HEADER_SCHEMA,
        drops=["_size"],
    )


def read_dbf(
    headers_df: DataFrame,
    schema: Mapping[str, str],
    code_page: Column | str = LATIN_1,
    split_bytes: int = MAX_SPLIT_BYTES,
) -> DataFrame:
    """Return one row per non-deleted record of the readable files from `read_headers`.

    Requires a `path` column. `rec` is the record's index within its file. Fields in `schema` are
    resolved per file by lowercase name, and are null if missing from a file.
    """
    return decode_records(file_blocks(headers_df, split_bytes), schema, code_page).drop(
        OTHER_FIELDS
    )


def read_dbf_cells(
    headers_df: DataFrame,
    code_page: Column | str = LATIN_1,
    split_bytes: int = MAX_SPLIT_BYTES,
) -> DataFrame:
    """Read files with unknown schemas in long format: one row per non-deleted record and field.

    Only the `*_value` column that matches the field's declared type is populated.
    """
    return decode_cells(file_blocks(headers_df, split_bytes), code_page)


def decode_cells(blocks_df: DataFrame, code_page: Column | str) -> DataFrame:
    """Decode the non-deleted records in `DBF_BLOCK_SCHEMA` rows to the `read_dbf_cells` format."""
    return (
        _live_records(blocks_df)
        .withColumn("field", explode("fields"))
        .select("*", "field.field_name", "field.field_type")
        .select("*", *_typed_value_columns(col("field"), code_page))
        .drop("fields", "record", "field")
    )


def decode_records(
    blocks_df: DataFrame,
    schema: Mapping[str, str],
    code_page: Column | str,
    strict: bool = False,
) -> DataFrame:
    """Decode the non-deleted records in `DBF_BLOCK_SCHEMA` rows using `extract_fields`."""
    return extract_fields(
        _live_records(locate_fields(blocks_df, schema, strict)), schema, code_page
    )


def locate_fields(
    files_df: DataFrame, schema: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Split a file's `fields` into `schema` fields and `OTHER_FIELDS`, once for all its records.

    If `strict`, fields whose type is incompatible with `schema` also go to `OTHER_FIELDS`.
    """

    def matches_schema(field: Column) -> Column:
        if not strict:
            return field.field_name.isin(*schema)
        compatible_keys = [
            type_code + name
            for name in schema
            for type_code in _FIELD_TYPES[schema[name]]
        ]
        return concat(field.field_type, field.field_name).isin(compatible_keys)

    matched_fields = F.filter("fields", matches_schema)
    fields_by_name = map_from_arrays(matched_fields.field_name, matched_fields)
    descriptors = F.struct(*(fields_by_name[name].alias(name) for name in schema))
    unmatched_fields = F.filter("fields", lambda field: ~matches_schema(field))
    return files_df.withColumns({"fields": descriptors, OTHER_FIELDS: unmatched_fields})


def extract_fields(
    records_df: DataFrame, schema: Mapping[str, str], code_page: Column | str
) -> DataFrame:
    """Replace `record` and its resolved `fields` with the `schema` columns and `OTHER_FIELDS`.

    Blank or unparseable non-text values become null. `OTHER_FIELDS` maps each unmatched field name
    to a struct of the `read_dbf_cells` value columns.
    """
    fields = {name: col("fields")[name] for name in schema}
    unmatched_values = transform(
        OTHER_FIELDS, lambda field: F.struct(*_typed_value_columns(field, code_page))
    )
    return (
        records_df.withColumns(
            {
                name: _cell_bytes(field.offset, field.width)
                for name, field in fields.items()
            }
        )
        .withColumns(
            {name: _cell_value(col(name), schema[name], code_page) for name in schema}
        )
        .withColumn(
            OTHER_FIELDS,
            map_from_arrays(f"{OTHER_FIELDS}.field_name", unmatched_values),
        )
        .drop("fields", "record")
    )


def as_other_field(text: Column) -> Column:
    """Wrap a string column in an `OTHER_FIELDS` value struct."""
    nulls = (
        lit(None).cast(data_type).alias(name)
        for name, (data_type, _) in _VALUE_COLUMNS.items()
    )
    return F.struct(*nulls).withField("text_value", text)


def is_live(record: Column | str) -> Column:
    """Return whether a record is flagged as not deleted."""
    return substring(record, 1, 1) == LIVE


def _live_records(blocks_df: DataFrame) -> DataFrame:
    return explode_blocks(blocks_df).filter(is_live("record"))


def _typed_value_columns(field: Column, code_page: Column | str) -> list[Column]:
    """Build the value columns for a field of `record`, populating only the one for its type."""
    has_decimals = (field.field_type == "N") & (field.decimals > 0)
    effective_type = when(has_decimals, "F").otherwise(field.field_type)
    cell = _cell_bytes(field.offset, field.width)
    return [
        when(
            effective_type == type_code, _cell_value(cell, data_type, code_page)
        ).alias(name)
        for name, (data_type, type_code) in _VALUE_COLUMNS.items()
    ]


def _cell_bytes(offset: Column, width: Column) -> Column:
    """Slice a field's raw bytes and trim trailing spaces, which are the same in every code page."""
    return rtrim(substring("record", offset + 1, width).cast("string"))


def _cell_value(cell: Column, data_type: str, code_page: Column | str) -> Column:
    padding = lit(" \0")
    if data_type == "string":
        return rtrim(decode_text(cell.cast("binary"), code_page), padding)
    text = ltrim(rtrim(make_valid_utf8(cell), padding))
    if data_type == "bigint":
        return parse_integer(text)
    if data_type == "double":
        return parse_decimal(text)
    if data_type == "date":
        iso_date = regexp_replace(text, r"(....)(..)(..)", "$1-$2-$3")
        return when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_date.try_cast("date"))
    if data_type == "boolean":
        return when(text.rlike(r"\A[TtYyFfNn]\z"), text.cast("boolean"))
    raise ValueError(f"dBASE has no field for the type {data_type}")


def content_blocks(files_df: DataFrame) -> DataFrame:
    """Read `DBF_BLOCK_SCHEMA` rows from the `content` column, skipping unreadable files."""
    return flat_map_files(files_df, _read_content, ["content"], DBF_BLOCK_SCHEMA)


def file_blocks(headers_df: DataFrame, split_bytes: int = MAX_SPLIT_BYTES) -> DataFrame:
    """Split each readable file into record ranges and read them in parallel."""
    bytes_per_split = split_size(
        headers_df, expr("n_records * record_length"), split_bytes
    )
    splits_df = (
        headers_df.filter("problem IS NULL AND n_records > 0")
        .withColumn("step", ceil(bytes_per_split / col("record_length")))
        .withColumn("start", expr("explode(sequence(0, n_records - 1, step))"))
        .withColumn("end", expr("least(start + step, n_records)"))
        .drop("step", *_HEADER_SCHEMA.names)
    )
    bounds = ["start", "end"]
    return flat_map_files(
        distribute_work(splits_df),
        _read_range,
        ["path", *bounds],
        DBF_BLOCK_SCHEMA,
        drops=bounds,
    )


def read_layout(stream: BinaryIO) -> Layout | None:
    """Parse the header and advance to the first record. Return None if invalid or truncated."""
    preamble = stream.read(_PART_BYTES)
    if len(preamble) < _PART_BYTES:
        return None
    version, n_records, header_length, record_length = struct.unpack(
        _PREAMBLE_FORMAT, preamble
    )
    if version != VERSION or header_length <= _PART_BYTES:
        return None
    descriptors = stream.read(header_length - _PART_BYTES)
    if _PART_BYTES + len(descriptors) < header_length:
        return None
    fields, offset = [], 1
    for start in range(0, len(descriptors) - _PART_BYTES + 1, _PART_BYTES):
        if descriptors.startswith(_END_OF_FIELDS, start):
            break
        name, type_code, width, decimals = struct.unpack_from(
            _DESCRIPTOR_FORMAT, descriptors, start
        )
        name = name.partition(b"\0")[0].rstrip(b" ").decode(LATIN_1).lower()
        fields.append(Field(name, type_code.decode(LATIN_1), width, decimals, offset))
        offset += width
    return Layout(header_length, n_records, record_length, fields)


def read_blocks(
    stream: BinaryIO, layout: Layout, record_range: range
) -> Iterator[tuple[int, bytes]]:
    """Yield blocks of complete records as (first record index, bytes) pairs.

    The stream must already be positioned at the start of `record_range`.
    """
    records_per_block = BLOCK_BYTES // layout.record_length
    for first_rec in record_range[::records_per_block]:
        n_bytes = (
            min(records_per_block, record_range.stop - first_rec) * layout.record_length
        )
        data = stream.read(n_bytes)
        if len(data) < n_bytes:
            raise TruncatedFileError
        yield first_rec, data


def block_row(layout: Layout, first_rec: int, data: bytes) -> Chunk:
    """Convert a block from `read_blocks` to a `DBF_BLOCK_SCHEMA` row."""
    n_records = len(data) // layout.record_length
    record_type = pa.binary(layout.record_length)
    records = pa.Array.from_buffers(record_type, n_records, [None, pa.py_buffer(data)])
    fields = [list(layout.by_name().values())]
    return {**as_block(first_rec, records.cast(pa.binary())), "fields": fields}


def _read_header(source: bytes | str | None, size: int | None = None) -> list[Chunk]:
    with open_source(source) as stream:
        layout = read_layout(stream)
        size = size or stream.seek(0, io.SEEK_END)
    if layout is None:
        return one_row(problem="bad_header")
    error_code = None
    if not layout.is_consistent:
        error_code = "bad_layout"
    elif size < layout.offset_of(layout.n_records):
        error_code = "cut_short"
    return one_row(
        fields=layout.fields,
        n_records=layout.n_records,
        record_length=layout.record_length,
        problem=error_code,
    )


def _read_range(source: bytes | str, start: int, end: int) -> Iterator[Chunk]:
    with open_source(source) as stream:
        layout = read_layout(stream)
        stream.seek(layout.offset_of(start))
        for first_rec, data in read_blocks(stream, layout, range(start, end)):
            yield block_row(layout, first_rec, data)


def _read_content(content: bytes | None) -> Iterator[Chunk]:
    [header] = _read_header(content)
    if header["problem"] == [None]:
        yield from _read_range(content, 0, *header["n_records"])
