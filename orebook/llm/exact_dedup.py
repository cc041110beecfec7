"""Exact deduplication by 128-bit hash with byte-level verification. Uses no Python UDFs."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    map_from_entries,
    md5,
    pmod,
    row_number,
    sha2,
    struct,
    try_element_at,
    unhex,
    xxhash64,
)

from orebook.llm.frames import text_or_empty, unique_column_name
from orebook.operators.skew import find_hot_keys
from orebook.runtime import stored, task_count

# Duplicate groups with at most this many rows are not worth salting.
SLICE_ROWS = 200

_KEEP_STRATEGIES = {
    "smallest": (F.min, asc_nulls_last),
    "largest": (F.max, desc_nulls_last),
}


def md5_bytes(text: Column) -> Column:
    """Return the 128-bit MD5 digest of `text` as binary."""
    return unhex(md5(text))


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Add the duplicate group's `keep_id` and `group_size`, and a `kept` flag, to every row.

    Rows are shuffled once, by `content_hash`. Texts with the same hash are then compared directly,
    so hash collisions never merge groups. Groups too large for one task are salted and get their
    totals from a separate aggregation with a map-side combine.

    Null and empty texts form one group. Exactly one row per group is kept, even if that row is
    repeated. A null id is kept only if the group has no non-null id.
    """
    if keep not in _KEEP_STRATEGIES:
        raise ValueError(f"keep must be one of: {', '.join(_KEEP_STRATEGIES)}")
    keep_agg, keep_order = _KEEP_STRATEGIES[keep]
    docs = stored(docs)
    text = text_or_empty(text_col)
    digest_col, hot_col, salt_col, group_col = (
        unique_column_name(docs, x) for x in ("digest", "hot", "salt", "group")
    )

    hashed = docs.withColumn(digest_col, content_hash(text))
    hot_groups = _aggregate_hot_groups(
        hashed.select(id_col, text, digest_col), keep_agg
    ).toDF(digest_col, hot_col)
    salted = (
        hashed.join(broadcast(hot_groups), digest_col, "left")
        .withColumn(salt_col, pmod(xxhash64(id_col), col(hot_col)["slices"]))
        .withColumn(group_col, try_element_at(col(hot_col)["groups"], sha2(text, 256)))
        .repartition(digest_col, salt_col)
    )
    text_window = Window.partitionBy(digest_col, salt_col, text).orderBy(
        keep_order(id_col)
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    keep_id = coalesce(col(group_col)["keep_id"], keep_agg(id_col).over(full_window))
    marker_cols = {
        "keep_id": keep_id,
        "group_size": coalesce(col(group_col)["size"], count("*").over(full_window)),
        "kept": (row_number().over(text_window) == 1) & keep_id.eqNullSafe(col(id_col)),
    }
    return salted.withColumns(marker_cols).drop(
        digest_col, hot_col, salt_col, group_col
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return the rows kept by `mark_exact_duplicates`, with the input columns unchanged."""
    marker_cols = ("keep_id", "group_size", "kept")
    renames = {
        name: unique_column_name(docs, name)
        for name in docs.columns
        if name.lower() in marker_cols
    }
    marked = mark_exact_duplicates(
        docs.withColumnsRenamed(renames), id_col, text_col, keep
    )
    return marked.filter("kept").drop(*marker_cols).toDF(*docs.columns)


def _aggregate_hot_groups(
    df: DataFrame, keep_agg: Callable[[str], Column]
) -> DataFrame:
    """Return the salt count (`slices`) and per-text totals (`groups`) for each skewed hash.

    There is at most about one skewed hash per task. Rows are grouped by their full text, then the
    groups are keyed by SHA-256 to keep the result small enough to broadcast.
    """
    df = df.toDF("id", "text", "digest")
    hot_keys = find_hot_keys(
        df.select("digest"), SLICE_ROWS, task_count(df.sparkSession)
    )
    totals = struct(keep_agg("id").alias("keep_id"), count("*").alias("size"))
    groups = map_from_entries(collect_list(struct(sha2("text", 256), "totals")))
    return (
        df.join(broadcast(hot_keys), "digest")
        .groupBy("digest", "_slices", "text")
        .agg(totals.alias("totals"))
        .groupBy("digest")
        .agg(struct(F.max("_slices").alias("slices"), groups.alias("groups")))
    )
