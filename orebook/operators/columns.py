"""Schema transformations with strict column validation.

Spark silently ignores renaming or dropping a missing column. These operators raise instead, so
that schema drift in a source fails the job rather than causing silent data loss.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or raise a `ValueError` listing all missing columns."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"input lacks required columns: {', '.join(missing_cols)}")
    return df


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return rename_columns(df, {name: name.lower() for name in df.columns})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, raising if the result would have duplicate names."""
    names = [mapping.get(name, name) for name in require_columns(df, mapping).columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"column names would collide: {', '.join(duplicates)}")
    return df.toDF(*names)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising if any is missing."""
    return require_columns(df, names).select(*names)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns, raising if any is missing."""
    return require_columns(df, names).drop(*names)


def tag_source(df: DataFrame, name: str, value: Column | str) -> DataFrame:
    """Add a source lineage column, replacing any column of the same name (case-insensitive)."""
    return df.withColumn(name, lit(value))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column behind a predicate pushdown barrier, so later filters do not recompute it.

    Spark pushes a filter below a projection by inlining the column's expression at every
    reference. It cannot push the filter below a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
