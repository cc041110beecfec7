"""An exact edit-distance similarity self-join that avoids comparing all pairs.

If a string is split into k + 1 segments, any string within k edits contains one of them unchanged
at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings are therefore
bucketed with segments as blocking keys. Real names share long substrings, such as a company's
legal form, so some buckets are oversized. These are split recursively by removing the shared
segment and segmenting the remainder, until every bucket is small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    count,
    explode,
    expr,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
)

from orebook.operators.columns import union_all
from orebook.operators.joins import lookup_join
from orebook.runtime import materialize

BUCKET_ROWS = 128


def edit_distance_pairs(
    texts: DataFrame, max_edits: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return all pairs `text_a < text_b` within `max_edits`, with their distance as `n_edits`.

    `texts` must have a single column.
    """
    candidates = []
    members = _initial_buckets(texts, max_edits)
    while True:
        members = _mark_oversized_buckets(
            _split_buckets(members, max_edits), max_edits, bucket_rows
        )
        candidates.append(_generate_candidate_pairs(members.filter("NOT is_crowded")))
        members = members.filter("is_crowded")
        if members.isEmpty():
            break
    return (
        union_all(candidates)
        .select(
            least("anchor", "text").alias("text_a"),
            greatest("anchor", "text").alias("text_b"),
            levenshtein("anchor", "text", max_edits).alias("n_edits"),
        )
        .filter("n_edits > 0")
        .distinct()
    )


def _initial_buckets(texts: DataFrame, max_edits: int) -> DataFrame:
    """Create one bucket per length, with texts of that length as anchors and longer ones as probes.

    `rest` is the text with the bucket's shared segments removed, and `surplus` is the text's
    length minus the anchor length.
    """
    return (
        texts.toDF("text")
        .distinct()
        .withColumn("surplus", explode(sequence(lit(0), lit(max_edits))))
        .filter("length(text) >= surplus")
        .selectExpr(
            "xxhash64(length(text) - surplus) AS bucket",
            "text",
            "text AS rest",
            "surplus",
            "surplus = 0 AS is_anchor",
        )
    )


def _split_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member to a sub-bucket for every segment and valid position shift.

    At least one unchanged segment has no more edits than segments on each side of it, so only a
    few shifts need to be checked.
    """
    n_segments = max_edits + 1
    anchor_length = "(length(rest) - surplus)"
    start = f"(segment * {anchor_length} DIV {n_segments})"
    end = f"((segment + 1) * {anchor_length} DIV {n_segments})"
    return (
        members.withColumn("segment", expr(f"explode(sequence(0, {max_edits}))"))
        .withColumn("shift", expr("explode(sequence(-segment, segment))"))
        .filter(f"abs(surplus - shift) <= {max_edits} - segment")
        .withColumns({"start": expr(f"{start} + shift"), "end": expr(f"{end} + shift")})
        .filter("start >= 0 AND end <= length(rest)")
        .selectExpr(
            "xxhash64(bucket, segment, substr(rest, start + 1, end - start)) AS bucket",
            "text",
            "left(rest, start) || substr(rest, end + 1) AS rest",
            "surplus",
            "is_anchor AND shift = 0 AS is_anchor",
        )
    )


def _mark_oversized_buckets(
    members: DataFrame, max_edits: int, bucket_rows: int
) -> DataFrame:
    """Drop buckets that cannot produce a pair, and flag those that need further splitting.

    Anchors with at most `max_edits` characters remaining all match each other, so such a bucket
    is bounded by the size of its own output and is not flagged.
    """
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(count("*").alias("size"), bool_or("is_anchor").alias("has_anchor"))
        .filter("has_anchor AND size > 1")
        .select("bucket", "size")
    )
    is_oversized = expr(
        f"size > {bucket_rows} AND length(rest) - surplus > {max_edits}"
    )
    joined_df = lookup_join(members, materialize(bucket_sizes), ["bucket"])
    return materialize(joined_df.withColumn("is_crowded", is_oversized).drop("size"))


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair the anchors of each small bucket with its other members, skipping mirrored pairs."""
    anchors = members.filter("is_anchor").selectExpr("bucket", "text AS anchor")
    pairs = members.join(anchors, "bucket").filter("NOT is_anchor OR anchor < text")
    return pairs.select("anchor", "text")
