"""Hot key detection and salting to mitigate data skew."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from orebook.runtime import materialize

# Expected number of sampled rows per task's share of the data, for hot key detection.
SAMPLES_PER_SHARE = 100
# Salt buckets are smaller than a task's share because several may hash to the same task.
SLICES_PER_SHARE = 4
# Maximum number of tasks writing a partition that is too small for Spark to split by size.
WRITE_SALT_BUCKETS = 8

# Floating-point sums can differ between task attempts, and Spark cannot hash maps or variants.
_UNHASHABLE_TYPES = re.compile("double|float|map<|variant")


def find_hot_keys(keys_df: DataFrame, slice_rows: int, n_tasks: int) -> DataFrame:
    """Return keys with more rows than the per-task average, with a salt bucket count in `_slices`.

    At most about `n_tasks` keys can be that large, so the result is safe to broadcast.
    `slice_rows` is a lower bound on both the hot key threshold and the target bucket size.

    Counts are estimated from a sample, since exact counts would need a shuffle as large as the one
    being balanced. The estimates affect only partitioning, never correctness. The result is
    materialized so that every downstream step sees the same keys. `keys_df` is read twice.
    """
    n_rows = keys_df.count()
    if n_rows <= slice_rows:
        return keys_df.withColumn("_slices", lit(1)).limit(0)
    rows_per_task = max(slice_rows, n_rows / n_tasks)
    fraction = min(1.0, SAMPLES_PER_SHARE / rows_per_task)
    estimated_rows = col("_draws") / fraction
    n_buckets = ceil(estimated_rows / max(slice_rows, rows_per_task / SLICES_PER_SHARE))
    return materialize(
        keys_df.sample(fraction, seed=0)
        .groupBy(*keys_df.columns)
        .agg(count("*").alias("_draws"))
        .filter(estimated_rows > rows_per_task)
        .select(*keys_df.columns, n_buckets.alias("_slices"))
    )


def salt(df: DataFrame, n_buckets: Column | int) -> Column:
    """Return a salt in `[0, n_buckets)` that, unlike a random one, is stable across task retries.

    The salt hashes the row with its partition id, which spreads exact duplicates across buckets.
    """
    hash_cols = [
        name for name, data_type in df.dtypes if not _UNHASHABLE_TYPES.search(data_type)
    ]
    return pmod(xxhash64(*hash_cols, spark_partition_id()), n_buckets)


def cluster_for_writing(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows so each output partition gets a few large files instead of one per task.

    The rebalance hint lets Spark coalesce small salt buckets and further split large ones.
    """
    salted_df = df.withColumn("_lane", salt(df, WRITE_SALT_BUCKETS))
    return salted_df.hint("rebalance", partition_col, "_lane").drop("_lane")
