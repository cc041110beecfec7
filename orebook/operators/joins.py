"""Equi-join helpers, including a salted join for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from orebook.operators.skew import find_hot_keys, salt
from orebook.runtime import fits_broadcast, stored, task_count

# Keys with at most this many rows are not worth salting.
SLICE_ROWS = 100_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be skewed on `keys`, to a `lookup` table with few rows per key.

    Let Spark broadcast the lookup table if it is small enough; otherwise use a salted join.
    """
    if fits_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Shuffle-join `df` to `lookup`, salting the hot keys of `df` to spread them across tasks.

    Only lookup rows for hot keys are replicated. Adaptive query execution cannot handle the skew
    when the lookup is aggregated on the join keys, as it then has no separate shuffle to split.
    Hot key detection also reads `df`, so it is materialized first unless it is a plain scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat lookup rows")
    keys = list(keys)
    df = stored(df)
    n_tasks = task_count(df.sparkSession)
    hot_keys = broadcast(find_hot_keys(df.select(*keys), slice_rows, n_tasks))
    if hot_keys.isEmpty():
        return df.join(lookup, keys, how)
    n_buckets = coalesce("_slices", lit(1))
    # Null join keys never match, so those rows can be spread across all tasks.
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    row_salt = salt(df, when(has_null_key, n_tasks).otherwise(n_buckets))
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    left = df.join(hot_keys, keys, "left").select(*df.columns, row_salt.alias("_salt"))
    right = lookup.join(hot_keys, keys, "left").select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def attach_columns(
    left: DataFrame, right: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Full outer join two DataFrames on a unique row key, raising if non-key columns overlap."""
    overlapping_cols = sorted(set(left.columns) & set(right.columns) - set(row_key))
    if overlapping_cols:
        raise ValueError(f"both sides have the columns: {', '.join(overlapping_cols)}")
    return left.join(right, list(row_key), "full")


def stale_partitions(
    remote: DataFrame, local: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `remote` rows whose local copy is `missing` or strictly `older`, with the `reason`."""
    return with_stale_reason(remote, local, keys).filter("reason IS NOT NULL")


def with_stale_reason(
    remote: DataFrame, local: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare `remote.modified_at` with `local.loaded_at` and add `reason`, null if up to date.

    Both sides must have one row per key. Keys that only exist locally are ignored.
    """
    loaded_at = col("loaded_at")
    reason = when(loaded_at.isNull(), "missing").when(
        loaded_at < col("modified_at"), "older"
    )
    return remote.join(local, list(keys), "left").withColumn("reason", reason)
