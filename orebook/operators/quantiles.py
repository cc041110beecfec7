"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    spark_partition_id,
    struct,
)

from orebook.runtime import materialize


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of each group's non-null values, omitting all-null groups.

    Spark's built-in `median` collects a whole group into one buffer. This function instead
    range-partitions the distinct values evenly, uses the partition counts to locate each group's
    median, and searches only the partitions that contain it.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(struct(*keys).alias("group"), col(value_col).alias("value"))
        .agg(count("*").alias("n"))
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned_df = materialize(
        value_counts.repartitionByRange("group", "value").withColumn(
            "range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy("group")
    median_ranges = (
        partitioned_df.groupBy("group", "range")
        .agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum("n").over(group_window))
        .withColumn("below", F.sum("n").over(group_window.orderBy("range")) - col("n"))
        .filter(_contains_median_rank())
        .drop("n")
    )
    range_window = Window.partitionBy("group", "range").orderBy("value")
    return (
        partitioned_df.join(median_ranges, ["group", "range"])
        .withColumn("below", col("below") + F.sum("n").over(range_window) - col("n"))
        .filter(_contains_median_rank())
        .groupBy("group")
        .agg(avg("value").alias("median"))
        .select("group.*", "median")
    )


def _contains_median_rank() -> Column:
    """Check whether ranks `below + 1` to `below + n` include a median rank of `total` values."""
    return expr("2 * below <= total AND 2 * (below + n) >= total")
