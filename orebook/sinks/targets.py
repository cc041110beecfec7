"""Atomic multi-table publishing to a Parquet directory or a SQL database."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from orebook.operators.constraints import TableSpec
from orebook.runtime import empty_table, new_id
from orebook.sinks.commits import CommitLog
from orebook.storage import child_names


class Target(Protocol):
    """A sink that serves named tables to dashboards."""

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace the given tables, parent tables first. Other tables are unchanged."""

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table. Raise `LookupError` if it does not exist."""

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read multiple tables from a consistent snapshot."""


class ParquetTarget:
    """A target that stores versioned Parquet tables at `<root>/<table>/<version>`."""

    def __init__(self, spark: SparkSession, root: str):
        self._log = CommitLog(spark, root)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables in order, then commit once. They may derive from previous versions."""
        base_commit = self._log.latest()
        manifest = dict(base_commit.content)
        version = new_id()
        for name, df in tables.items():
            self.write_version(name, version, df)
            manifest[name] = {"version": version, "schema": df.schema.jsonValue()}
        self._log.append(base_commit, manifest)

    def write_version(self, name: str, version: str, df: DataFrame) -> None:
        """Stage a table version, which is not visible to readers until committed."""
        df.write.parquet(f"{self._log.root}/{name}/{version}")

    def read(self, name: str) -> DataFrame:
        return self.read_together(name)[0]

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read multiple tables from one commit. The snapshot stays readable across later commits."""
        manifest = self._log.latest().content
        if missing := [name for name in names if name not in manifest]:
            raise LookupError(f"{self._log.root} has no table {', '.join(missing)}")
        return [
            self._log.scan(
                [f"{name}/{manifest[name]['version']}"], manifest[name]["schema"]
            )
            for name in names
        ]

    def superseded_folders(self) -> list[str]:
        """List non-current version directories for a retention job to delete between runs."""
        return [
            f"{self._log.root}/{name}/{version}"
            for name, table in self._log.latest().content.items()
            for version in child_names(f"{self._log.root}/{name}")
            if version != table["version"]
        ]


def read_or_empty(spark: SparkSession, target: Target, spec: TableSpec) -> DataFrame:
    """Read the table for `spec`, or return an empty DataFrame if it is not yet published."""
    try:
        return target.read(spec.name)
    except LookupError:
        return empty_table(spark, spec.schema)


def publish_tables(
    tables: Mapping[str, DataFrame], target: Target
) -> dict[str, DataFrame]:
    """Replace the tables in one commit and read them back from the target."""
    target.publish(tables)
    return {name: target.read(name) for name in tables}


def replace_table(df: DataFrame, target: Target, name: str) -> DataFrame:
    """Overwrite a table and read it back from the target."""
    return publish_tables({name: df}, target)[name]
