"""Byte-level access to shared storage from both the driver and executors."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

COPY_BYTES = 1 << 20

_REMOTE = re.compile(r"(?!file:)(\w+)://([^/]*)(.*)", re.DOTALL)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Resolve `location` to a fully qualified URI as Spark does, so executors use the same path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve `location` to a filesystem and a path within it."""
    remote_match = _REMOTE.fullmatch(location)
    if remote_match is None:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", location)
    scheme, authority, path = remote_match.groups()
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = locate(location)
    return filesystem.open_input_file(path)


def file_size(location: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    filesystem, path = locate(location)
    return filesystem.get_file_info(path).size


def child_names(folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `folder`, or [] if it does not exist."""
    filesystem, path = locate(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(
        entry.base_name for entry in entries if entry.base_name[0] not in "._"
    )


@contextmanager
def atomic_writer(location: str, replace: bool = True) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `location` on success.

    If `replace` is false, raise `FileExistsError` when the destination exists at rename time. On a
    mounted filesystem or HDFS, exactly one of two concurrent writers succeeds. Object stores have
    no atomic rename-if-absent, so there is a race condition between the check and the move.
    """
    filesystem, path = locate(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        if replace:
            filesystem.move(temp_path, path)
        else:
            _rename_if_absent(filesystem, temp_path, path)
    finally:
        with suppress(OSError):
            filesystem.delete_file(temp_path)


def _rename_if_absent(filesystem: fs.FileSystem, temp_path: str, path: str) -> None:
    if isinstance(filesystem, fs.LocalFileSystem):
        os.link(temp_path, path)
    elif filesystem.get_file_info(path).is_file:
        raise FileExistsError(path)
    else:
        filesystem.move(temp_path, path)
