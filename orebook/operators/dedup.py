"""Deduplication and top-N per group, explicitly ordered so results never depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from orebook.functions import ColumnOrName, as_column


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based rank in `rank_col`.

    Spark also applies a `row_number` filter on the map side (`WindowGroupLimit`), so each group
    shuffles at most `n` rows per input partition, regardless of its size.
    """
    # Spark's sort compares a prefix of the first sort column before comparing full rows. Leading
    # with a hash of the keys lets that prefix resolve nearly all comparisons between groups.
    window = Window.partitionBy(F.hash(*keys), *keys)
    ranked_df = df.withColumn(rank_col, row_number().over(window.orderBy(*order)))
    return ranked_df.filter(col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`."""
    return top_per_group(df, keys, order, 1, "_place").drop("_place")


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by ascending `order`."""
    return keep_first(df, keys, [as_column(column).desc() for column in order])


def distinct_rows(df: DataFrame, ordinal_col: str | None = None) -> DataFrame:
    """Remove exact duplicates and add each row's occurrence count as `n_copies`.

    `ordinal_col` is excluded from the comparison, and its minimum value is kept.
    """
    group_cols = [name for name in df.columns if name != ordinal_col]
    ordinal_aggs = [F.min(ordinal_col).alias(ordinal_col)] if ordinal_col else []
    deduped_df = df.groupBy(*group_cols).agg(
        count("*").alias("n_copies"), *ordinal_aggs
    )
    return deduped_df.select(*df.columns, "n_copies")
