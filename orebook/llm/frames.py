"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from orebook.runtime import materialize, session_settings

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Log2 of the maximum number of 64-bit words in a Bloom filter. Bounds the broadcast size.
FILTER_WORD_BITS = 19

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(text: Column | str) -> Column:
    """Return `text` with nulls replaced by the empty string."""
    return coalesce(text, lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already in `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def document_key(id_col: str, text_col: str) -> Column:
    """Build an (`id`, `digest`) struct that identifies a document despite null or duplicate ids.

    Spark treats null struct fields as equal, so joins on this key are null-safe.
    """
    digest = xxhash64(text_or_empty(text_col))
    return struct(col(id_col).alias("id"), digest.alias("digest"))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark `df` as the build side of a shuffle hash join.

    Use this for tables that grow with the corpus. It avoids both broadcasting `df` and sorting
    the texts on the other side of the join.
    """
    return df.hint("shuffle_hash")


def bloom_filter_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join `large_df` with a materialized `small_df` that matches few of its rows.

    A fixed-size blocked Bloom filter drops most unmatched rows before the shuffle. It has no
    false negatives; more keys only raise the false positive rate.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 64 - FILTER_WORD_BITS)
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(3)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", expr("1L"), n) for n in bit_positions),
    )
    bloom_filter = small_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    candidates = large_df.join(broadcast(bloom_filter), may_match, "left_semi")
    return candidates.join(hint_shuffle_hash(small_df), list(keys))


def attach_lookup_column(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    on: str,
    value: Column | str,
    name: str,
) -> DataFrame:
    """Left join `lookup_df` where `key` equals `on`, adding its `value` as column `name`.

    Unmatched rows get null. `lookup_df` must have one row per key and be materialized, so that
    Spark knows its size and can split skewed partitions at runtime.
    """
    key_col = unique_column_name(docs, "key")
    value_col = unique_column_name(docs, "value")
    key_values = lookup_df.select(on, value).toDF(key_col, value_col)
    joined = docs.join(key_values, key == col(key_col), "left")
    return joined.withColumn(name, col(value_col)).drop(key_col, value_col)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` and immediately clean up its upstream shuffle files.

    Spark otherwise keeps them until garbage collection, so several full-corpus shuffles could
    accumulate on executor disks.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
