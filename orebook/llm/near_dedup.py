"""Near-duplicate detection: MinHash LSH generates candidate edges, exact Jaccard verifies them."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from orebook.llm import batches, buckets
from orebook.llm.frames import (
    attach_lookup_column,
    document_key,
    bloom_filter_join,
    hint_shuffle_hash,
    store,
    text_or_empty,
    unique_column_name,
)
from orebook.llm.minhash import Shingles, band_keys
from orebook.llm.union_find import UnionFind

_LINKS_SCHEMA = "a bigint, b bigint"
# Per-row overhead, measured in shingles, so that tiles of very short texts are also bounded.
_ROW_SHINGLES = 300


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents are linked if their sets of `shingle_size`-word shingles have a Jaccard similarity of
    at least `threshold`. The number of bands, each of `band_size` bins, is chosen so that a pair
    exactly at the threshold has a false negative rate of `miss_rate`. A tile holds two blocks of
    about `block_shingles` shingles each.
    """

    shingle_size: int = 5
    threshold: float = 0.8
    band_size: int = 5
    miss_rate: float = 1e-6
    block_shingles: int = 200_000


def near_duplicate_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` flag for each row.

    `component_id` is the smallest id in the connected component, and that document is kept. A text
    shorter than the shingle size forms a single shingle. A null text or one without words has no
    shingles and is never linked. The threshold is inclusive. Rows with the same id and text are
    one document and get the same result; a null id is kept only if its component has no other id.
    """
    components = _assign_components(docs, config, id_col, text_col)
    return components.select(
        col("document.id").alias(id_col),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        (col("document") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `near_duplicate_components` marks as kept, unchanged."""
    components = _assign_components(docs, config, id_col, text_col)
    duplicates = store(
        components.filter("document != keeper").select("document").distinct()
    )
    key = document_key(id_col, text_col)
    flag_col = unique_column_name(docs, "dropped")
    flagged = attach_lookup_column(
        docs, key, hint_shuffle_hash(duplicates), "document", lit(True), flag_col
    )
    return flagged.filter(isnull(flag_col)).drop(flag_col)


def _assign_components(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `document` key, `n_shingles` and canonical document key (`keeper`).

    Exact duplicates are collapsed into one node before bucketing, and only texts that share a
    bucket are read a second time.
    """
    size, threshold, band_size, miss_rate, _ = config
    n_bands = buckets.required_band_count(
        buckets.threshold_as_fraction(threshold), band_size, miss_rate
    )
    texts = docs.select(
        document_key(id_col, text_col).alias("document"),
        text_or_empty(text_col).alias("text"),
    )
    sketch = batches.map_texts(
        "text",
        partial(_compute_sketches, size, n_bands, band_size),
        "struct<n_shingles bigint, bands array<bigint>>",
    )
    sketched = store(
        texts.select(
            "document", unhex(sha2("text", 256)).alias("sha"), sketch.alias("sketch")
        )
    ).select("document", "sha", "sketch.*")
    nodes = store(
        sketched.filter("n_shingles > 0")
        .groupBy("sha", "n_shingles", "bands")
        .agg(
            _min_document_key("document").alias("document"),
            count("*").alias("n_copies"),
        )
        .withColumn("node", buckets.generate_node_id(col("n_copies")))
    )
    members = buckets.bucket_members(nodes)
    candidates = store(
        nodes.join(buckets.candidate_nodes(members), "node").drop("bands")
    )
    candidate_texts = store(
        bloom_filter_join(texts, candidates, ["document"])
        .select("node", "n_shingles", make_valid_utf8("text").alias("text"))
        .distinct()
    )
    union_find = _build_components(members, candidate_texts, config)
    node_roots = union_find.find(nodes.select("node", "sha", "document"))
    canonical_docs = store(
        node_roots.groupBy("root").agg(_min_document_key("document").alias("keeper"))
    )
    canonical_by_hash = node_roots.select("sha", "root").join(canonical_docs, "root")
    return sketched.join(canonical_by_hash, "sha", "left").select(
        "document", "n_shingles", coalesce("keeper", "document").alias("keeper")
    )


def _min_document_key(key_col: str) -> Column:
    """Aggregate to the document key with the smallest id, nulls last."""
    return F.min(struct(isnull(f"{key_col}.id"), key_col))[key_col]


def _build_components(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> UnionFind:
    """Union similar nodes in each bucket: verify star edges, then compare unresolved members."""
    similarity_args = config.shingle_size, buckets.threshold_as_fraction(
        config.threshold
    )
    union_find = UnionFind(members.sparkSession)
    star_edges = buckets.attach_edge_texts(
        buckets.star_edges(members), texts.select("node", "text")
    )
    union_find.union(
        star_edges.mapInArrow(partial(_verify_edges, *similarity_args), _LINKS_SCHEMA)
    )

    unresolved = buckets.find_unresolved_members(members, union_find)
    if not unresolved.isEmpty():
        with_sizes = store(unresolved.join(texts.select("node", "n_shingles"), "node"))
        weight = col("n_shingles") + _ROW_SHINGLES
        centres, others = buckets.build_tiles(with_sizes, weight, config.block_shingles)
        tiles = (
            centres.withColumn("is_centre", lit(True))
            .unionByName(others.withColumn("is_centre", lit(False)))
            .groupBy(*buckets.TILE_KEY, "node", "root")
            .agg(F.max("is_centre").alias("is_centre"))
            .join(texts.select("node", "text"), "node")
            .groupBy(*buckets.TILE_KEY)
        )
        union_find.union(
            tiles.applyInArrow(
                lambda tile: _find_tile_links(*similarity_args, tile), _LINKS_SCHEMA
            )
        )
    return union_find


def _compute_sketches(
    size: int, n_bands: int, band_size: int, texts: pa.Array
) -> pa.Array:
    shingles = Shingles(texts, size)
    n_shingles = np.bincount(shingles.sets()[0], minlength=len(texts))
    keys = band_keys(shingles.signatures(n_bands * band_size), n_bands)
    bands = pa.ListArray.from_arrays(np.arange(len(texts) + 1) * n_bands, keys.ravel())
    return pa.StructArray.from_arrays([n_shingles, bands], ["n_shingles", "bands"])


def _meets_threshold(
    threshold: Fraction, intersection: np.ndarray, union: np.ndarray
) -> np.ndarray:
    return threshold.denominator * intersection >= threshold.numerator * union


def _verify_edges(
    size: int, threshold: Fraction, edge_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in edge_batches:
        n_bytes = pc.add(
            pc.binary_length(batch["text_a"]), pc.binary_length(batch["text_b"])
        )
        for edges in (batch[chunk] for chunk in batches.chunks(n_bytes)):
            texts = pa.concat_arrays([edges["text_a"], edges["text_b"]])
            rows, shingles = Shingles(texts, size).sets()
            edge_indices = rows % len(edges)
            union = np.bincount(batches.distinct_pairs(edge_indices, shingles)[0])
            is_link = _meets_threshold(
                threshold, np.bincount(edge_indices) - union, union
            )
            yield edges.select(["a", "b"]).filter(is_link)


def _find_tile_links(size: int, threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Compare each centre with the whole tile at once and return one link per union of roots."""
    rows, shingles = Shingles(tile["text"].combine_chunks(), size).sets()
    set_sizes = np.bincount(rows)
    rows, shingles = _diff_from_majority(rows, shingles, len(tile))
    n_diffs = np.bincount(rows, minlength=len(tile))
    is_shared = np.bincount(shingles)[shingles] > 1
    rows = rows[is_shared]
    shingles = shingles[is_shared]
    roots, links = tile["root"].to_numpy().copy(), []
    for centre in np.flatnonzero(tile["is_centre"].to_numpy()):
        centre_diffs = shingles[slice(*np.searchsorted(rows, (centre, centre + 1)))]
        n_shared_diffs = np.bincount(
            rows[np.isin(shingles, centre_diffs, kind="table")], minlength=len(tile)
        )
        symmetric_diff = n_diffs + n_diffs[centre] - 2 * n_shared_diffs
        intersection = (set_sizes + set_sizes[centre] - symmetric_diff) // 2
        is_link = _meets_threshold(
            threshold, intersection, intersection + symmetric_diff
        )
        for root in np.unique(roots[is_link & (roots != roots[centre])]):
            links.append((roots[centre], root))
            roots[roots == root] = roots[centre]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])


def _diff_from_majority(
    rows: np.ndarray, shingles: np.ndarray, n_sets: int
) -> tuple[np.ndarray, ...]:
    """Return each set's symmetric difference with the shingles found in a majority of the sets.

    Two sets have the same symmetric difference as their diffs, which are much smaller.
    """
    is_majority = 2 * np.bincount(shingles) > n_sets
    majority = np.flatnonzero(is_majority)
    in_majority = is_majority[shingles]
    is_missing = np.ones((n_sets, len(majority)), bool)
    is_missing[rows[in_majority], np.searchsorted(majority, shingles[in_majority])] = (
        False
    )
    missing_rows, missing_cols = np.nonzero(is_missing)
    rows = np.append(rows[~in_majority], missing_rows)
    shingles = np.append(shingles[~in_majority], majority[missing_cols])
    return batches.distinct_pairs(rows, shingles)
