"""Declarative table constraints, validated in Spark before any row is written to a target."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    isnull,
    length,
    lit,
    struct,
    when,
)

from orebook.functions.text import concat_matching_labels
from orebook.operators.joins import lookup_join
from orebook.operators.missing import drop_incomplete


@dataclass(frozen=True)
class ColumnSpec:
    """A string column of at most `width` characters, or a double column if `width` is None.

    A database pads a `fixed` column to its width.
    """

    name: str
    width: int | None = None
    required: bool = False
    default: float | None = None
    fixed: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and primary key. A child table includes the key columns of its `parent`."""

    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...]
    parent: "TableSpec | None" = None

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        """The Spark schema as a DDL string."""
        return ", ".join(
            f"{column.name} {'double' if column.width is None else 'string'}"
            for column in self.columns
        )


class ConstraintError(ValueError):
    """Raised when rows violate a declared constraint. No data has been modified."""


def _violation_conditions(spec: TableSpec) -> dict[tuple[str, str], Column]:
    """Map each (column name, problem) pair to a condition that is true for violating rows."""
    conditions = {}
    for column in spec.columns:
        if column.required:
            conditions[column.name, "null"] = isnull(column.name)
        if column.width is not None:
            conditions[column.name, "too_long"] = length(column.name) > column.width
    return conditions


def format_violations(spec: TableSpec) -> Column:
    """The column rules that a row breaks, like `nome:null,uso:too_long`; null if it breaks none."""
    return concat_matching_labels(
        {
            ":".join(rule): is_violated
            for rule, is_violated in _violation_conditions(spec).items()
        }
    )


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill missing values in the columns that declare a default."""
    defaults = {column.name: column.default for column in spec.columns}
    defaults = {name: value for name, value in defaults.items() if value is not None}
    return df.fillna(defaults) if defaults else df


def check_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply defaults and add a `violations` array of (column_name, problem, n_chars) structs.

    `problem` is `null` for a missing required value and `too_long` for one exceeding its width.
    """
    violations = [
        when(
            is_violated,
            struct(
                lit(name).alias("column_name"),
                lit(problem).alias("problem"),
                length(name).alias("n_chars"),
            ),
        )
        for (name, problem), is_violated in _violation_conditions(spec).items()
    ]
    return apply_defaults(df, spec).withColumn(
        "violations", array_compact(array(violations))
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with `n_rows` and `has_null`."""
    has_null = reduce(or_, map(isnull, keys))
    counts = (
        df.groupBy(*keys)
        .agg(count("*").alias("n_rows"))
        .withColumn("has_null", has_null)
    )
    return counts.filter("n_rows > 1 OR has_null")


def check_foreign_key(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows with no matching parent. As in SQL, keys containing a null are exempt."""
    parent_keys = parent.select(*keys).distinct()
    orphans = lookup_join(drop_incomplete(child, keys), parent_keys, keys, "left_anti")
    return orphans.select(*child.columns)


def check_domain(df: DataFrame, column: str, domain: DataFrame) -> DataFrame:
    """Return the rows whose non-null `column` value is not in the single-column `domain` table."""
    return check_foreign_key(df, domain.toDF(column), [column])
