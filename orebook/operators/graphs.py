"""Connected components and shortest paths over a table of `(src, dst)` edges."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from orebook.operators.columns import union_all
from orebook.operators.joins import lookup_join
from orebook.runtime import materialize, save_parquet, scratch_folder

# Number of Arrow edge batches a task contracts at a time, which bounds its memory usage.
CHUNK_BATCHES = 100
# More hops per pass mean fewer materialized tables, but the query plan grows quadratically.
HOPS_PER_PASS = 6


def connected_components(
    edges: DataFrame, chunk_batches: int = CHUNK_BATCHES
) -> DataFrame:
    """Label each `node` of an undirected graph with the representative node of its `component`.

    Each pass shuffles the edges by node, and each task contracts its local components. The roots
    of local components that share a node form the next, smaller graph. Roots are chosen by hash,
    so the number of passes is logarithmic even for one long chain.
    """
    levels = []
    for seed in count():
        local_roots = materialize(_contract_edges(edges, seed, chunk_batches))
        levels.append(local_roots.filter("root = parent").select("node", "parent"))
        edges = local_roots.filter("root != parent").selectExpr(
            "root AS src", "parent AS dst"
        )
        if edges.isEmpty():
            break
    labels = levels.pop().toDF("node", "component")
    for level in reversed(levels):
        labelled_df = lookup_join(
            level, labels.toDF("parent", "component"), ["parent"], "left"
        )
        labels = materialize(
            labelled_df.select(
                "node", coalesce("component", "parent").alias("component")
            )
        )
    return labels


def _contract_edges(edges: DataFrame, seed: int, chunk_batches: int) -> DataFrame:
    """Return one row per `node` and local component `root`; `parent` is the node's minimum root.

    A node has at most one row per chunk it appears in, regardless of its degree.
    """
    node_type = dict(edges.dtypes)["src"]
    both_directions = expr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    return (
        edges.select(both_directions)
        .distinct()
        .hint("rebalance", "src")
        .withColumns(
            {f"{name}_draw": xxhash64(name, lit(seed)) for name in ("src", "dst")}
        )
        .mapInArrow(
            partial(_find_local_roots, chunk_batches),
            f"node {node_type}, root {node_type}",
        )
        .distinct()
        .withColumn("parent", F.min("root").over(Window.partitionBy("node")))
    )


def _find_local_roots(
    chunk_batches: int, edges: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every node to the reachable node with the lowest hash."""
    for batches in batched(edges, chunk_batches):
        chunk = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            chunk["src"].chunks + chunk["dst"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([chunk["src_draw"], chunk["dst_draw"]])
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        src, dst = np.split(np.argsort(hash_order)[codes], 2)
        roots = _min_reachable_nodes(len(nodes), src, dst)
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def _min_reachable_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorized union-find."""
    root = np.arange(n_nodes)
    while not np.array_equal(src_root := root[src], dst_root := root[dst]):
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def shortest_hops(
    edges: DataFrame, sources: DataFrame, hops_per_pass: int = HOPS_PER_PASS
) -> DataFrame:
    """Return each `node` reachable from `sources` along directed edges, with its minimum `hops`.

    `via` is the smallest predecessor on a shortest path, or null for a source. Each pass runs
    several levels of breadth-first search over one shuffle of the edges, then prunes edges into
    visited nodes. Earlier passes are therefore never rescanned, and the edge table keeps shrinking.
    """
    spark = edges.sparkSession
    scratch_dir = scratch_folder(spark, "hops")
    null_node = lit(None).cast(edges.schema["src"].dataType)
    initial_df = sources.toDF("node").withColumns({"hops": lit(0), "via": null_node})
    visited = save_parquet(initial_df, f"{scratch_dir}/0")
    for depth in count(0, hops_per_pass):
        frontiers = [visited.filter(col("hops") == depth)]
        if frontiers[0].isEmpty():
            return spark.read.schema(visited.schema).parquet(
                scratch_dir, recursiveFileLookup=True
            )
        visited_dst = visited.selectExpr("node AS dst")
        edges = materialize(
            edges.select("src", "dst").join(visited_dst, "dst", "left_anti")
        )
        for hops in range(depth + 1, depth + hops_per_pass + 1):
            out_edges = edges.join(
                frontiers[-1].selectExpr("node AS src"), "src", "left_semi"
            )
            successors = out_edges.groupBy("dst").agg(lit(hops), F.min("src"))
            frontiers.append(successors.toDF("node", "hops", "via"))
        shortest = F.min(struct("hops", "via")).alias("way")
        paths = (
            union_all(frontiers[1:])
            .groupBy("node")
            .agg(shortest)
            .select("node", "way.*")
        )
        visited = save_parquet(paths, f"{scratch_dir}/{depth + hops_per_pass}")
