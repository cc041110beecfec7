"""Build connected components from MinHash LSH buckets without all-pairs comparison.

Each bucket member is first compared only with the bucket's centre, forming a star graph. This
resolves most buckets. In the rest, two members may be similar to each other but not to the centre,
so each member outside the bucket's largest component becomes the centre of its own star. These
comparisons are partitioned into tiles of bounded size. Buckets are never capped, and no
connection within a bucket is lost.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from orebook.llm.frames import store
from orebook.llm.union_find import UnionFind
from orebook.operators.skew import find_hot_keys
from orebook.runtime import task_count

# Buckets with at most this many members are not worth splitting.
SLICE_ROWS = 1_000
TILE_KEY = ["bucket", "centre_block", "member_block"]


def threshold_as_fraction(threshold: float) -> Fraction:
    """Convert a decimal Jaccard threshold to a fraction for exact integer comparisons."""
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold lies above 0 and at most at 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def required_band_count(threshold: float, band_size: int, miss_rate: float) -> int:
    """Return the band count that limits the false negative rate at `threshold` to `miss_rate`."""
    band_miss_rate = max(1 - threshold**band_size, miss_rate)
    return math.ceil(math.log(miss_rate, band_miss_rate))


def generate_node_id(n_copies: Column) -> Column:
    """Generate unique row ids, lower for heavily duplicated texts. Materialize them before use.

    The node with the lowest id is a bucket's centre. The most duplicated text tends to be the
    original of its variants, so its star connects the most nodes. Results do not depend on the ids.
    """
    rarity = 63 - floor(log2(n_copies))
    return shiftleft(rarity, 57) + monotonically_increasing_id()


def bucket_members(signatures: DataFrame) -> DataFrame:
    """Return a (`bucket`, `node`, `centre`) row for each non-centre member of each bucket.

    `signatures` must be a materialized table of `node` and `bands`. Buckets are shuffled once,
    except hot buckets that are too large for one task. These get their centres from a broadcast
    join with an aggregate that has at most about one row per task.
    """
    entries = signatures.select(explode("bands").alias("bucket"), "node")
    hot_keys = find_hot_keys(
        entries.select("bucket"), SLICE_ROWS, task_count(signatures.sparkSession)
    )
    cold_entries = entries.join(broadcast(hot_keys), "bucket", "left_anti")
    members = cold_entries.withColumn(
        "centre", F.min("node").over(Window.partitionBy("bucket"))
    )
    if not hot_keys.isEmpty():
        hot_entries = entries.join(broadcast(hot_keys), "bucket", "left_semi")
        centres = hot_entries.groupBy("bucket").agg(F.min("node").alias("centre"))
        members = members.unionByName(entries.join(broadcast(centres), "bucket"))
    return store(members.filter("node != centre"))


def candidate_nodes(members: DataFrame) -> DataFrame:
    """Return the distinct nodes that share a bucket with another node."""
    return members.select(explode(array("centre", "node")).alias("node")).distinct()


def star_edges(members: DataFrame) -> DataFrame:
    """Return the edges from each centre `a` to its members `b`, deduplicated across buckets."""
    return members.selectExpr("centre AS a", "node AS b").distinct()


def attach_edge_texts(edges: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `text_a` and `text_b` by joining a materialized table of `node` and `text`.

    The centre is joined last to avoid shuffling its text once per edge. Spark splits the skewed
    partition of a large star at runtime.
    """
    return edges.join(texts.toDF("b", "text_b"), "b").join(
        texts.toDF("a", "text_a"), "a"
    )


def find_unresolved_members(members: DataFrame, union_find: UnionFind) -> DataFrame:
    """Return `bucket`, `node`, `root` and `is_outsider` for members of multi-component buckets.

    Outsiders are nodes outside their bucket's largest component. Buckets with the same largest
    component, such as the bands of one cluster, are merged to avoid comparing a pair once per band.
    """
    with_roots = store(union_find.find(members.select("bucket", "node")))
    largest_components = store(
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("n_roots"),
            F.max(struct("count", "root"))["root"].alias("core"),
        )
        .filter("n_roots > 1")
    )
    unresolved = with_roots.join(largest_components, "bucket").withColumn(
        "is_outsider", expr("root != core")
    )
    return store(
        unresolved.selectExpr(
            "core AS bucket", "node", "root", "is_outsider"
        ).distinct()
    )


def build_tiles(
    unresolved: DataFrame, weight: Column, block_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return the outsiders and all members of a materialized table, replicated by `TILE_KEY`.

    Both sides are hash-partitioned into blocks of about `block_weight`, so each outsider is paired
    with each member of its bucket in exactly one tile.
    """

    def count_blocks(weights: Column) -> Column:
        return greatest(ceil(F.sum(weights) / block_weight), lit(1))

    def replicate_to_tiles(df: DataFrame, block_col: str, other_col: str) -> DataFrame:
        with_block = df.withColumn(block_col, pmod(xxhash64("node"), f"{block_col}s"))
        other_blocks = explode(sequence(lit(0).cast("long"), col(f"{other_col}s") - 1))
        return with_block.withColumn(other_col, other_blocks).drop(
            f"{block_col}s", f"{other_col}s"
        )

    block_counts = unresolved.groupBy("bucket").agg(
        count_blocks(when(col("is_outsider"), weight)).alias("centre_blocks"),
        count_blocks(weight).alias("member_blocks"),
    )
    with_counts = unresolved.join(store(block_counts), "bucket")
    centres = replicate_to_tiles(
        with_counts.filter("is_outsider"), "centre_block", "member_block"
    )
    return centres, replicate_to_tiles(with_counts, "member_block", "centre_block")
