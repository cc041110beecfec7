"""Utilities for listing files as DataFrames and reading them into rows on executors."""

import fnmatch
import hashlib
import io
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from orebook.functions.text import file_name
from orebook.runtime import distribute_work, materialize, task_count
from orebook.storage import file_size, locate, open_file, qualify_path

BATCH_BYTES = 8 << 20
MIN_SPLIT_BYTES = 1 << 20
MAX_SPLIT_BYTES = 32 << 20
# Use several splits per task so that one extra split does not make a task a straggler.
RANGES_PER_TASK = 4
ENTRIES_PER_CHUNK = 10_000

# A columnar batch of output rows, with one sequence or Arrow array per column.
Chunk = Mapping[str, Sequence | pa.Array]
# Packs consecutive records into one row, so file metadata is serialized only once per block.
BLOCK_SCHEMA = pa.schema({"first_rec": pa.int64(), "records": pa.list_(pa.binary())})

_FILE_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "n_bytes": pa.int64(), "mtime_s": pa.int64()}
)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List the files under `folder` as a materialized DataFrame of (path, n_bytes, mtime_s).

    Only metadata is read, and subdirectories are listed in parallel on executors. Hidden entries
    are skipped, as in Spark. Unlike Spark's file sources, this includes empty files, because failed
    downloads must be reported.
    """
    root_df = spark.range(1, numPartitions=1).select(
        lit(qualify_path(spark, folder)).alias("folder")
    )
    top_level_df = flat_map_files(
        root_df,
        partial(_list_folder, False),
        ["folder"],
        _FILE_LISTING_SCHEMA,
        drops=["folder"],
    )
    entries_df = flat_map_files(
        distribute_work(top_level_df),
        _expand_entry,
        _FILE_LISTING_SCHEMA.names,
        _FILE_LISTING_SCHEMA,
        drops=_FILE_LISTING_SCHEMA.names,
    )
    name_matches = file_name("path").rlike(rf"\A{fnmatch.translate(pattern)}")
    return materialize(entries_df.where(isnotnull("n_bytes") & name_matches))


def _expand_entry(
    path: str, n_bytes: int | None, mtime_s: int | None
) -> Iterable[Chunk]:
    is_folder = n_bytes is None
    return (
        _list_folder(True, path)
        if is_folder
        else one_row(path=path, n_bytes=n_bytes, mtime_s=mtime_s)
    )


def _list_folder(recursive: bool, folder: str) -> Iterator[Chunk]:
    """Yield the non-hidden entries of `folder`. `n_bytes` is null for directories."""
    filesystem, root = locate(folder)
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=recursive))
    visible = (
        entry for entry in entries if not re.search("/[._]", entry.path[len(root) :])
    )
    for batch in batched(visible, ENTRIES_PER_CHUNK):
        yield {
            "path": [folder + entry.path[len(root) :] for entry in batch],
            "n_bytes": [entry.size if entry.is_file else None for entry in batch],
            "mtime_s": [entry.mtime_ns and entry.mtime_ns // 10**9 for entry in batch],
        }


def with_file_sizes(files_df: DataFrame) -> DataFrame:
    """Add `n_bytes`, the size of the file at each `path`, or null if it does not exist."""
    size_schema = pa.schema({"n_bytes": pa.int64()})
    return flat_map_files(
        files_df, lambda path: one_row(n_bytes=file_size(path)), ["path"], size_schema
    )


def checksum_files(files_df: DataFrame) -> DataFrame:
    """Add a `sha256` checksum for each `path`. Files are streamed, so they can be any size."""
    return flat_map_files(
        files_df, _checksum, ["path"], pa.schema({"sha256": pa.string()})
    )


def _checksum(path: str | None) -> list[Chunk]:
    if path is None:
        return one_row(sha256=None)
    with open_file(path) as file:
        return one_row(sha256=hashlib.file_digest(file, "sha256").hexdigest())


def split_size(files_df: DataFrame, n_bytes: Column, max_bytes: int) -> Column:
    """Compute a split size in bytes that spreads a file across all tasks, within size limits."""
    target_bytes = ceil(n_bytes / (RANGES_PER_TASK * task_count(files_df.sparkSession)))
    return least(greatest(target_bytes, lit(MIN_SPLIT_BYTES)), lit(max_bytes))


def source_column(files_df: DataFrame) -> str:
    """Return the source column name: `content` (file bytes) if present, otherwise `path`."""
    return "content" if "content" in files_df.columns else "path"


def open_source(source: bytes | str | None) -> BinaryIO:
    """Open a path or raw bytes as a binary stream. Null is treated as an empty file."""
    return open_file(source) if isinstance(source, str) else io.BytesIO(source or b"")


def one_row(**values: object) -> list[Chunk]:
    """Build a single-row reader result from column values."""
    return [{name: [value] for name, value in values.items()}]


def as_block(first_rec: int, records: pa.Array) -> Chunk:
    """Pack records starting at index `first_rec` into a `BLOCK_SCHEMA` row."""
    list_array = pa.ListArray.from_arrays([0, len(records)], records)
    return {"first_rec": [first_rec], "records": list_array}


def explode_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode `BLOCK_SCHEMA` rows to one row per `record`, with its index in the file as `rec`."""
    return (
        blocks_df.select("*", posexplode("records").alias("rec", "record"))
        .withColumn("rec", col("first_rec") + col("rec"))
        .drop(*BLOCK_SCHEMA.names)
    )


def flat_map_files(
    files_df: DataFrame,
    reader: Callable[..., Iterable[Chunk]],
    input_columns: Sequence[str],
    reader_schema: pa.Schema,
    drops: Sequence[str] = (),
) -> DataFrame:
    """Call `reader` with each row's `input_columns` values and stream the resulting rows.

    All columns of `files_df` except `content` and `drops` are passed through to each output row.
    Columns of `reader_schema` that are missing from a chunk are filled with nulls.
    """
    passthrough_fields = [
        field for field in files_df.schema if field.name not in ("content", *drops)
    ]
    passthrough_columns = [field.name for field in passthrough_fields]
    input_df = files_df.select(
        *passthrough_columns, struct(*input_columns).alias("_arguments")
    )
    output_schema = StructType([*passthrough_fields, *from_arrow_schema(reader_schema)])
    return input_df.mapInArrow(
        partial(_read_batches, reader, reader_schema), output_schema
    )


def _read_batches(
    reader: Callable[..., Iterable[Chunk]],
    reader_schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer chunks into batches of about `BATCH_BYTES`, regardless of file boundaries."""
    for batch in batches:
        passthrough_batch = batch.drop_columns("_arguments")
        chunks, row_indices, n_bytes = [], [], 0
        for index, arguments in enumerate(batch["_arguments"]):
            for chunk in reader(*arguments.as_py().values()):
                chunks.append(_as_batch(chunk, reader_schema))
                row_indices.append(index)
                n_bytes += chunks[-1].nbytes
                if n_bytes >= BATCH_BYTES:
                    yield _attach_input_columns(chunks, row_indices, passthrough_batch)
                    chunks, row_indices, n_bytes = [], [], 0
        if chunks:
            yield _attach_input_columns(chunks, row_indices, passthrough_batch)


def _as_batch(chunk: Chunk, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(chunk.values())))
    columns = [
        chunk[field.name] if field.name in chunk else pa.nulls(n_rows, field.type)
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)


def _attach_input_columns(
    chunks: list[pa.RecordBatch],
    row_indices: list[int],
    passthrough_batch: pa.RecordBatch,
) -> pa.RecordBatch:
    reader_batch = pa.concat_batches(chunks)
    repeated_batch = passthrough_batch.take(
        np.repeat(row_indices, [len(chunk) for chunk in chunks])
    )
    names = passthrough_batch.column_names + reader_batch.column_names
    return pa.record_batch(repeated_batch.columns + reader_batch.columns, names=names)
