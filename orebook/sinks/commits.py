"""Atomic commits for sets of Parquet folders.

Writers only add new folders. A small numbered commit file, written last, lists the current ones,
so a failed job leaves only orphaned folders that readers ignore.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orebook.storage import atomic_writer, child_names, open_file, qualify_path


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. Each location expects one writer at a time."""


class Commit(NamedTuple):
    """The committed state of a location. Commit 0 has no content and denotes an empty location."""

    number: int
    content: dict


class CommitLog:
    """Manages the commits under `<root>/commits` and reads the Parquet folders they reference."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)

    def latest(self) -> Commit:
        commit_files = child_names(f"{self.root}/commits")
        if not commit_files:
            return Commit(0, {})
        with open_file(f"{self.root}/commits/{commit_files[-1]}") as file:
            return Commit(
                int(commit_files[-1].removesuffix(".json")), json.loads(file.read())
            )

    def append(self, base: Commit, content: dict) -> None:
        """Commit `content`, or raise `ConcurrentWriteError` if `base` is no longer the latest."""
        path = f"{self.root}/commits/{base.number + 1:012d}.json"
        try:
            with atomic_writer(path, replace=False) as file:
                file.write(json.dumps(content).encode())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed while it was being written"
            ) from error

    def scan(self, folders: Sequence[str], schema: dict, **options: str) -> DataFrame:
        """Read Parquet folders under the root, using a schema in Spark's JSON representation."""
        reader = self.spark.read.schema(StructType.fromJson(schema)).options(**options)
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders))
