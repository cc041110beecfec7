"""JDBC helpers for inspecting table metadata and creating tables from a `TableSpec`."""

import re
from collections.abc import Callable, Sequence
from contextlib import closing
from typing import NamedTuple

from orebook.operators.constraints import TableSpec

# Maps `java.sql.Types` codes to normalized type names.
_TYPE_NAMES = {
    -5: "BIGINT",
    1: "CHAR",
    4: "INTEGER",
    6: "FLOAT",
    8: "FLOAT",
    12: "VARCHAR",
    2005: "CLOB",
}


class ColumnDefinition(NamedTuple):
    """A database column definition. `parent_table` is the table its foreign key references."""

    column_name: str
    data_type: str
    width: int | None
    is_required: bool
    in_primary_key: bool
    parent_table: str | None


def declared_columns(spec: TableSpec) -> list[ColumnDefinition]:
    """Return the expected column definitions for a table spec."""
    parent_key = spec.parent.primary_key if spec.parent else ()
    return [
        ColumnDefinition(
            column.name,
            "FLOAT" if column.width is None else "CHAR" if column.fixed else "VARCHAR",
            column.width,
            column.required,
            column.name in spec.primary_key,
            spec.parent.name if column.name in parent_key else None,
        )
        for column in spec.columns
    ]


class Connection:
    """A thin wrapper around an open `java.sql.Connection`."""

    def __init__(self, connection):
        self._connection = connection
        self._metadata = connection.getMetaData()
        self._quote_mark = self._metadata.getIdentifierQuoteString()

    def quote(self, *names: str) -> str:
        mark = self._quote_mark
        return ", ".join(mark + name.replace(mark, mark * 2) + mark for name in names)

    def execute(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.execute(sql)

    def first_value(self, sql: str) -> object:
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            return result_set.getObject(1) if result_set.next() else None

    def count(self, table: str) -> int:
        return self.first_value(f"SELECT COUNT(*) FROM {table}")

    def has_table(self, table: str) -> bool:
        return bool(self._about(table, self._metadata.getTables, ["TABLE_NAME"], None))

    def describe(self, table: str) -> list[ColumnDefinition]:
        """Return a table's columns in order with lowercase names, or [] if it does not exist."""
        metadata = self._metadata
        primary_key = [
            name
            for (name,) in self._about(table, metadata.getPrimaryKeys, ["COLUMN_NAME"])
        ]
        foreign_keys = metadata.getImportedKeys(*self._place(table))
        parent_tables = dict(_rows(foreign_keys, ["FKCOLUMN_NAME", "PKTABLE_NAME"]))
        fields = ["COLUMN_NAME", "DATA_TYPE", "TYPE_NAME", "COLUMN_SIZE", "IS_NULLABLE"]
        columns = []
        for name, type_code, native_type, size, nullable in self._about(
            table, metadata.getColumns, fields, None
        ):
            data_type = _TYPE_NAMES.get(type_code, native_type.upper())
            width = size if data_type.endswith("CHAR") else None
            parent_table = (
                parent_tables[name].lower() if name in parent_tables else None
            )
            constraints = nullable == "NO", name in primary_key, parent_table
            columns.append(
                ColumnDefinition(name.lower(), data_type, width, *constraints)
            )
        return columns

    def readers(self, table: str) -> list[str]:
        """Return a table's `SELECT` grantees, excluding the current user, quoted for `GRANT`."""
        grants = self._about(
            table, self._metadata.getTablePrivileges, ["GRANTEE", "PRIVILEGE"]
        )
        current_user = self._metadata.getUserName().lower()
        grantees = {
            name
            for name, privilege in grants
            if privilege == "SELECT" and name.lower() != current_user
        }
        return [
            name if name == "PUBLIC" else self.quote(name) for name in sorted(grantees)
        ]

    def create(self, spec: TableSpec) -> None:
        clauses = [
            self.quote(column.name)
            + (
                " DOUBLE PRECISION"
                if column.width is None
                else f" {definition.data_type}({column.width})"
            )
            + ("" if column.default is None else f" DEFAULT {column.default}")
            + (" NOT NULL" if column.required else "")
            for column, definition in zip(
                spec.columns, declared_columns(spec), strict=True
            )
        ]
        clauses.append(f"PRIMARY KEY ({self.quote(*spec.primary_key)})")
        if spec.parent:
            foreign_key = self.quote(*spec.parent.primary_key)
            clauses.append(
                f"FOREIGN KEY ({foreign_key}) REFERENCES {spec.parent.name} ({foreign_key})"
            )
        self.execute(
            f"CREATE TABLE {validate_identifier(spec.name)} ({', '.join(clauses)})"
        )

    def ranges(
        self, table: str, partition_column: str | None, offsets: Sequence[int]
    ) -> list[str]:
        """Build predicates that range-partition a table at the given row `offsets`.

        Rows are ordered by `partition_column`, which must be a text or integer column. It defaults
        to the first such column, usually the leading primary key column, so that each partition is
        read with an index range scan.
        """
        candidates = (
            column
            for column in self.describe(table)
            if column.data_type in ("CHAR", "VARCHAR", "CLOB", "INTEGER", "BIGINT")
            and (
                partition_column is None
                or column.column_name == partition_column.lower()
            )
        )
        if not offsets or (column := next(candidates, None)) is None:
            return ["1 = 1"]
        key_expr = self.quote(self.column_names(table)[column.column_name])
        if column.data_type == "CLOB":
            key_expr = f"CAST({key_expr} AS VARCHAR(100))"
        sorted_query = (
            f"SELECT {key_expr} FROM {table} WHERE {key_expr} IS NOT NULL ORDER BY 1"
        )
        bound_queries = (
            f"{sorted_query} OFFSET {offset} ROWS FETCH NEXT 1 ROW ONLY"
            for offset in offsets
        )
        bounds = [
            _literal(bound)
            for bound in map(self.first_value, bound_queries)
            if bound is not None
        ]
        lower = ["1 = 1", *(f"{key_expr} >= {bound}" for bound in bounds)]
        upper = [*(f"{key_expr} < {bound}" for bound in bounds), "1 = 1"]
        first, *rest = map(" AND ".join, zip(lower, upper, strict=True))
        return [f"({key_expr} IS NULL OR {first})", *rest]

    def column_names(self, table: str) -> dict[str, str]:
        """Map a table's lowercase column names to their original case."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(
                f"SELECT * FROM {validate_identifier(table)} WHERE 1 = 0"
            )
            metadata = result_set.getMetaData()
            names = [
                metadata.getColumnName(index + 1)
                for index in range(metadata.getColumnCount())
            ]
        return {name.lower(): name for name in names}

    def copy_by_name(self, source: str, target: str) -> None:
        source_columns = self.column_names(source)
        target_columns = self.column_names(target)
        if missing := [name for name in source_columns if name not in target_columns]:
            raise ValueError(f"{target} has no column {', '.join(missing)}")
        self.execute(
            f"INSERT INTO {target} ({self.quote(*(target_columns[name] for name in source_columns))}) "
            f"SELECT {self.quote(*source_columns.values())} FROM {source}"
        )

    def _place(self, table: str) -> tuple[str | None, str, str]:
        if self._metadata.storesUpperCaseIdentifiers():
            table = table.upper()
        elif self._metadata.storesLowerCaseIdentifiers():
            table = table.lower()
        return self._connection.getCatalog(), self._connection.getSchema(), table

    def _about(
        self, table: str, get_metadata: Callable, fields: Sequence[str], *args: None
    ) -> list[tuple]:
        """Fetch metadata rows for this exact table, since JDBC may treat its name as a pattern."""
        qualified_name = self._place(table)
        rows = _rows(get_metadata(*qualified_name, *args), ["TABLE_NAME", *fields])
        return [row[1:] for row in rows if row[0] == qualified_name[-1]]


def _rows(result_set, columns: Sequence[str]) -> list[tuple]:
    with closing(result_set):
        return [
            tuple(map(result_set.getObject, columns))
            for _ in iter(result_set.next, False)
        ]


def _literal(value: str | int) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def validate_identifier(name: str) -> str:
    """Require a simple identifier, since table and role names are interpolated into SQL unquoted."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name
