"""Read one member from each ZIP archive in a DataFrame.

Every operator takes a DataFrame of files with a `member_name` column. Members are streamed, so
their size is not limited by memory, and the other members of an archive are never extracted.
"""

import lzma
import struct
import zipfile
import zlib
from collections.abc import Generator, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from hashlib import sha256
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, posexplode_outer

from orebook.runtime import materialize
from orebook.sources.dbase import (
    DBF_BLOCK_SCHEMA,
    DELETED,
    LIVE,
    TruncatedFileError,
    block_row,
    is_live,
    read_blocks,
    read_layout,
)
from orebook.sources.files import (
    Chunk,
    one_row,
    open_source,
    flat_map_files,
    source_column,
)
from orebook.storage import COPY_BYTES, atomic_writer, qualify_path

# Exceptions raised by corrupt data. Storage errors are excluded so that they fail the task and
# Spark retries it, instead of marking a valid archive as corrupt.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_UNZIP_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "member_path": pa.string(),
        "member_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_INSPECTION_SCHEMA = pa.schema(
    {"status": pa.string(), "n_live": pa.int64(), "n_deleted": pa.int64()}
)


class ArchiveError(Exception):
    """Raised when an archive member cannot be read. The message is the status to report."""


def unzip_members(
    archives_df: DataFrame, destination: str, folder_column: str
) -> DataFrame:
    """Extract each member to `<destination>/<folder_column>/` and report its status.

    `status` is `ok`, `bad_name` (for a null member name), `bad_zip`, `no_member` or `bad_member`.
    `member_path`, `member_bytes` and `sha256` are populated on success.
    """
    unzip = partial(_unzip, qualify_path(archives_df.sparkSession, destination))
    input_columns = [source_column(archives_df), "member_name", folder_column]
    return materialize(flat_map_files(archives_df, unzip, input_columns, _UNZIP_SCHEMA))


def inspect_archives(
    archives_df: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Validate that each member is a complete dBASE file with the required fields.

    `status` is any `unzip_members` status, `bad_dbf` or `missing_field`. `n_live` and `n_deleted`
    are populated when the status is `ok`.
    """
    inspect = partial(_inspect, set(required_fields), wants_records=False)
    return flat_map_files(
        archives_df,
        inspect,
        [source_column(archives_df), "member_name"],
        _INSPECTION_SCHEMA,
    )


def unpack_archives(
    archives_df: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Validate archives and, in the same pass, read records where `wants_records` is true.

    Validation matches `inspect_archives`. Each archive produces one row with its `status` and
    `fields`, plus one row with `rec` and `record` per non-deleted record read, even if corruption
    is detected later. Compressed streams are not splittable, so each archive is decompressed once
    by a single task. The result is materialized so that decoding and downstream steps can run in
    parallel.
    """
    input_columns = [source_column(archives_df), "member_name", "wants_records"]
    inspect = partial(_inspect, set(required_fields))
    blocks_df = flat_map_files(
        archives_df,
        inspect,
        input_columns,
        pa.unify_schemas([_INSPECTION_SCHEMA, DBF_BLOCK_SCHEMA]),
    )
    return materialize(
        blocks_df.select("*", posexplode_outer("records").alias("rec", "record"))
        .withColumn("rec", col("first_rec") + col("rec"))
        .filter(isnotnull("status") | is_live("record"))
        .drop("first_rec", "records")
    )


@contextmanager
def _open_member(source: bytes | str | None, name: str) -> Iterator[BinaryIO]:
    """Open an archive member as a stream. Its checksum is verified at EOF."""
    with open_source(source) as file:
        try:
            archive = zipfile.ZipFile(file)
            entry = archive.getinfo(name)
        except KeyError as error:
            raise ArchiveError("no_member") from error
        except _CORRUPT_ARCHIVE_ERRORS as error:
            raise ArchiveError("bad_zip") from error
        # Only the bzip2 decoder raises OSError for corrupt data.
        corruption_errors = (
            (*_CORRUPT_ARCHIVE_ERRORS, OSError)
            if entry.compress_type == zipfile.ZIP_BZIP2
            else _CORRUPT_ARCHIVE_ERRORS
        )
        try:
            with archive, archive.open(entry) as member:
                yield member
        except corruption_errors as error:
            raise ArchiveError("bad_member") from error


def _unzip(
    destination: str, source: bytes | str | None, name: str | None, folder: object
) -> list[Chunk]:
    if name is None:
        return one_row(status="bad_name")
    path = f"{destination}/{folder}/{name.rpartition('/')[2]}"
    digest = sha256()
    try:
        with _open_member(source, name) as member, atomic_writer(path) as file:
            while data := member.read(COPY_BYTES):
                file.write(data)
                digest.update(data)
            n_bytes = file.tell()
    except ArchiveError as error:
        return one_row(status=str(error))
    return one_row(
        status="ok", member_path=path, member_bytes=n_bytes, sha256=digest.hexdigest()
    )


def _inspect(
    required: set[str],
    source: bytes | str | None,
    name: str | None,
    wants_records: bool,
) -> Iterator[Chunk]:
    try:
        if name is None:
            raise ArchiveError("bad_name")
        with _open_member(source, name) as member:
            summary = yield from _read_records(member, required, wants_records)
            while member.read(COPY_BYTES):
                pass
    except ArchiveError as error:
        summary = one_row(status=str(error))
    yield from summary


def _read_records(
    member: BinaryIO, required: set[str], wants_records: bool
) -> Generator[Chunk, None, list[Chunk]]:
    """Yield record blocks if `wants_records` is true, and return the validation summary."""
    layout = read_layout(member)
    if layout is None or not layout.is_consistent:
        return one_row(status="bad_dbf")
    fields = layout.by_name()
    has_required = required <= fields.keys()
    n_live = n_deleted = 0
    try:
        for first_rec, records in read_blocks(member, layout, range(layout.n_records)):
            deletion_flags = records[:: layout.record_length]
            n_live += deletion_flags.count(LIVE)
            n_deleted += deletion_flags.count(DELETED)
            if wants_records and has_required:
                yield block_row(layout, first_rec, records) | {"fields": [None]}
    except TruncatedFileError:
        return one_row(status="bad_dbf")
    if not has_required:
        return one_row(status="missing_field")
    return one_row(
        status="ok", n_live=n_live, n_deleted=n_deleted, fields=list(fields.values())
    )
