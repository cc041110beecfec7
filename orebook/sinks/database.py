"""Transactional JDBC sink for SQL databases.

Spark commits JDBC writes per partition, so a direct write can expose partial results and a retried
task can insert duplicates. Rows are therefore written to staging tables in parallel, validated by
row count, and copied to the target tables in a single database transaction.
"""

import logging
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rtrim

from orebook.operators.constraints import (
    ConstraintError,
    TableSpec,
    check_foreign_key,
    check_primary_key,
)
from orebook.runtime import materialize, run_concurrently, scratch_scope
from orebook.sinks.sql import Connection, declared_columns, validate_identifier

logger = logging.getLogger(__name__)

BATCH_ROWS = 10_000
MAX_CONNECTIONS = 8
STAGING_ATTEMPTS = 3
# Without this, PostgreSQL executes a separate statement for each row in a batch.
_POSTGRESQL_PROPERTIES = {"reWriteBatchedInserts": "true"}
_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, width int, "
    "is_required boolean, in_primary_key boolean, parent_table string, n_values bigint"
)


class DatabaseTarget:
    """Reads and writes tables in a database's default schema.

    `properties` are JDBC connection properties, such as `user` and `password`. Tables in `specs`
    have their keys validated before publishing and are created with their constraints if missing.
    An existing table that does not match its spec is recreated if `recreate` is set; otherwise a
    warning is logged. `reader_role` is granted read access to published tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        specs: Sequence[TableSpec] = (),
        reader_role: str | None = None,
        batch_rows: int = BATCH_ROWS,
        max_connections: int = MAX_CONNECTIONS,
        recreate: bool = False,
    ):
        self.spark = spark
        self.url = url
        self.reader_role = reader_role and validate_identifier(reader_role)
        defaults = _POSTGRESQL_PROPERTIES if url.startswith("jdbc:postgresql:") else {}
        self._properties = defaults | dict(properties or {})
        self._specs = {spec.name: spec for spec in specs}
        self._batch_rows = batch_rows
        self._max_connections = max_connections
        self.recreate = recreate

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables in one transaction. Parent tables must be listed first.

        Tables are emptied rather than dropped, which preserves grants, views and indexes. A new
        table without a spec uses the DataFrame's schema.
        """
        with scratch_scope(self.spark), ExitStack() as cleanup:
            dfs = {
                validate_identifier(name): materialize(df)
                for name, df in tables.items()
            }
            self._check_keys(dfs)
            self._refill({name: self._stage(df, cleanup) for name, df in dfs.items()})

    def append(self, df: DataFrame, name: str) -> None:
        """Append `df` to an existing table atomically and exactly once. Columns match by name."""
        name = validate_identifier(name)
        with scratch_scope(self.spark), ExitStack() as cleanup:
            staging_table = self._stage(materialize(df), cleanup)
            with self._transaction() as connection:
                connection.copy_by_name(staging_table, name)

    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read a table, trimming trailing padding from CHAR columns.

        The read is partitioned into even ranges of `split_by`, which defaults to the first string
        or integer column. It uses one task per batch, up to the connection limit.
        """
        with self._transaction() as connection:
            if not connection.has_table(validate_identifier(name)):
                raise LookupError(f"the database has no table {name}")
            n_rows = connection.count(name)
            step = max(self._batch_rows, math.ceil(n_rows / self._max_connections))
            predicates = connection.ranges(name, split_by, range(step, n_rows, step))
            char_cols = [
                c.column_name
                for c in connection.describe(name)
                if c.data_type == "CHAR"
            ]
        properties = self._properties | {"fetchsize": str(self._batch_rows)}
        df = self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=properties
        )
        return df.withColumns(
            {c: rtrim(c) for c in df.columns if c.lower() in char_cols}
        )

    def read_together(self, *names: str) -> list[DataFrame]:
        """Materialize a consistent snapshot of the tables, using shared locks to block writers."""
        with self._transaction() as connection:
            if missing := [
                name
                for name in names
                if not connection.has_table(validate_identifier(name))
            ]:
                raise LookupError(f"the database has no table {', '.join(missing)}")
            for name in reversed(names):
                connection.execute(f"LOCK TABLE {name} IN SHARE MODE")
            return [materialize(self.read(name)) for name in names]

    def describe(self, *names: str) -> DataFrame:
        """Return the database definition and non-null count of each column in the given tables."""
        rows = []
        with self._transaction() as connection:
            for name in names:
                db_columns = connection.column_names(name)
                for position, (column, *attrs) in enumerate(
                    connection.describe(name), start=1
                ):
                    count_sql = f"SELECT COUNT({connection.quote(db_columns[column])}) FROM {name}"
                    rows.append(
                        (
                            name,
                            column,
                            position,
                            *attrs,
                            connection.first_value(count_sql),
                        )
                    )
        return self.spark.createDataFrame(rows, _DESCRIPTION_SCHEMA)

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.execute(statement)

    def _check_keys(self, tables: Mapping[str, DataFrame]) -> None:
        """Validate primary and foreign keys, since an existing table may not enforce them."""
        violations = {}
        for spec in (self._specs[name] for name in tables if name in self._specs):
            df, parent = tables[spec.name], spec.parent
            violations[f"primary key of {spec.name}"] = check_primary_key(
                df, spec.primary_key
            )
            if parent and parent.name in tables:
                orphans = check_foreign_key(df, tables[parent.name], parent.primary_key)
                violations[f"foreign key of {spec.name}"] = orphans
        results = run_concurrently(
            self.spark, *(df.isEmpty for df in violations.values())
        )
        if failed := [
            key for key, passed in zip(violations, results, strict=True) if not passed
        ]:
            raise ConstraintError(f"rows break the {' and the '.join(failed)}")

    def _refill(self, staged: Mapping[str, str]) -> None:
        """Overwrite each target table from its staging table, all in one transaction."""
        with self._transaction() as connection:
            self._define(staged, connection)
            for name in reversed(staged):
                connection.execute(f"DELETE FROM {name}")
            for name, staging_table in staged.items():
                connection.copy_by_name(staging_table, name)
                if self.reader_role:
                    connection.execute(f"GRANT SELECT ON {name} TO {self.reader_role}")

    def _define(self, staged: Mapping[str, str], connection: Connection) -> None:
        """Create missing tables and recreate outdated ones, restoring their SELECT grants."""
        grantees = {
            name: connection.readers(name)
            for name in self._outdated(staged, connection)
        }
        for name in reversed(grantees):
            connection.execute(f"DROP TABLE {name}")
        for name in (name for name in staged if not connection.has_table(name)):
            if name in self._specs:
                connection.create(self._specs[name])
            else:
                schema_query = f"SELECT * FROM {staged[name]} WITH NO DATA"
                connection.execute(f"CREATE TABLE {name} AS {schema_query}")
            for grantee in grantees.get(name, ()):
                connection.execute(f"GRANT SELECT ON {name} TO {grantee}")

    def _outdated(self, names: Iterable[str], connection: Connection) -> list[str]:
        """Return the tables to recreate, parents first. A child is recreated with its parent."""
        outdated = []
        for spec in (self._specs[name] for name in names if name in self._specs):
            columns = connection.describe(spec.name)
            is_parent_outdated = spec.parent and spec.parent.name in outdated
            if columns and (columns != declared_columns(spec) or is_parent_outdated):
                outdated.append(spec.name)
        if outdated and not self.recreate:
            logger.warning(
                "Not defined as declared, and kept so: %s", ", ".join(outdated)
            )
        return outdated if self.recreate else []

    def _stage(self, df: DataFrame, cleanup: ExitStack) -> str:
        """Write `df` to a new staging table and return the table's name.

        The write is retried on a row count mismatch. `cleanup` drops the staging tables on exit.
        """
        n_rows = df.count()
        n_batches = max(1, math.ceil(n_rows / self._batch_rows))
        repartitioned_df = df.repartition(min(n_batches, self._max_connections))
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid.uuid4().hex[:16]}"
            cleanup.callback(self._drop_staging, staging_table)
            self.write_staging(repartitioned_df, staging_table)
            with self._transaction() as connection:
                if connection.count(staging_table) == n_rows:
                    return staging_table
        raise RuntimeError("retried tasks kept writing rows twice; nothing was changed")

    def write_staging(self, df: DataFrame, staging_table: str) -> None:
        """Create a staging table and batch-insert `df`, using one connection per partition."""
        writer = df.write.option("batchsize", self._batch_rows)
        writer.jdbc(self.url, staging_table, properties=self._properties)

    def _drop_staging(self, staging_table: str) -> None:
        with self._transaction() as connection:
            if connection.has_table(staging_table):
                connection.execute(f"DROP TABLE {staging_table}")

    @contextmanager
    def _transaction(self) -> Iterator[Connection]:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield Connection(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self):
        """Connect through Spark's JDBC connection factory so that drivers in `--jars` are found."""
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", jvm.PythonUtils.toScalaMap(self._properties)
        )
        return (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_rows: int = BATCH_ROWS,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Bulk-append `df` to an existing table, matching columns by name."""
    DatabaseTarget(df.sparkSession, url, properties, batch_rows=batch_rows).append(
        df, table
    )
