"""Corpus-wide removal of exact and near-duplicate lines. Uses no Python UDFs.

Identical lines share one node. MinHash LSH over character shingles buckets similar nodes, exact
Jaccard similarity verifies the candidate edges, and union-find builds the connected components.
"""

from fractions import Fraction
from functools import reduce
from itertools import batched
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orebook.llm import buckets
from orebook.llm.frames import (
    attach_lookup_column,
    document_key,
    bloom_filter_join,
    hint_shuffle_hash,
    store,
    text_or_empty,
    unique_column_name,
)
from orebook.llm.union_find import UnionFind

# Shingles processed per exploded row. Higher values save lookups in the aggregate's hash table,
# but much higher values would make the generated method too large to compile.
SHINGLES_PER_ROW = 32
# Sorted shingles processed per exploded row when comparing two lines. Each generates more code.
COMPARED_PER_ROW = 4
# Length, in 64-bit words, of the bitmaps used to prune pairs before reading their texts.
BITMAP_WORDS = 16

# Shingles are sliced from UTF-16, which allows indexing without a scan. As in Java, a character
# beyond U+FFFF therefore counts as two, and invalid UTF-8 bytes become U+FFFD.
_UTF16_ENCODE_SQL = "encode({}, 'UTF-16LE')"
_BITMAP_COLUMNS = [f"word_{n}" for n in range(BITMAP_WORDS)]


class LineSimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for line deduplication.

    Lines match if their sets of `shingle_chars`-character shingles have a Jaccard similarity of at
    least `threshold`. Each band has `band_size` MinHash values, and the band count is chosen so
    that a pair exactly at the threshold is missed with probability `miss_rate`. More similar pairs
    are missed far less often. Larger bands need more MinHash values but yield fewer false
    candidates, which pays off for billions of lines. A tile holds two blocks of about
    `block_lines` lines each.
    """

    shingle_chars: int = 10
    threshold: float = 0.8
    band_size: int = 3
    miss_rate: float = 0.01
    block_lines: int = 500


def duplicate_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the `document` key, `line_no`, `keep_id` and `keep_line_no` of each line to remove.

    Each connected component keeps its first line in the document with the smallest id, nulls last.
    Lines are split on line feeds, numbered from 0 and compared without normalization. Lines
    shorter than a shingle only match exactly, and whitespace-only lines are never removed.
    """
    threshold = buckets.threshold_as_fraction(config.threshold)
    lines = _explode_lines(docs, id_col, text_col)
    nodes = store(_compute_signatures(lines, config))
    members = buckets.bucket_members(nodes)
    candidates = buckets.candidate_nodes(members).withColumn("is_candidate", lit(True))
    possible_duplicates = store(
        nodes.join(hint_shuffle_hash(candidates), "node", "left")
        .filter("is_candidate OR n_copies > 1")
        .select("high", "low", "node", "is_candidate")
    )
    occurrences = store(
        bloom_filter_join(lines, possible_duplicates, ["high", "low"]).selectExpr(
            "document", "line_no", "node", "if(is_candidate, line, NULL) AS text"
        )
    )
    texts = store(
        occurrences.filter("text IS NOT NULL").select("node", "text").distinct()
    )

    def verify_candidates(edges: DataFrame) -> DataFrame:
        return _verify_edges(
            buckets.attach_edge_texts(edges, texts), config.shingle_chars, threshold
        )

    union_find = UnionFind(docs.sparkSession)
    star_edges = store(verify_candidates(buckets.star_edges(members)))
    union_find.union(star_edges.filter("is_link"))
    unresolved = buckets.find_unresolved_members(members, union_find)
    if not unresolved.isEmpty():
        union_find.union(
            verify_candidates(
                _cross_component_edges(unresolved, star_edges, config)
            ).filter("is_link")
        )

    with_roots = union_find.find(occurrences.drop("text"))
    first_occurrence = F.min(struct(isnull("document.id"), "document", "line_no"))
    canonical_lines = store(
        with_roots.groupBy("root").agg(first_occurrence.alias("keeper"))
    )
    return (
        with_roots.join(canonical_lines, "root")
        .filter("document != keeper.document OR line_no != keeper.line_no")
        .selectExpr(
            "document",
            "line_no",
            "keeper.document.id AS keep_id",
            "keeper.line_no AS keep_line_no",
        )
    )


def drop_duplicate_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the lines found by `duplicate_lines` from each text and list them in `removed`.

    All rows are returned, and the remaining lines keep their order. Null texts stay null, and a
    text may become empty. Rows with the same id and text are one document and get the same result.
    """
    removed_entry = struct("line_no", "keep_id", "keep_line_no")
    removed_by_doc = store(
        duplicate_lines(docs, config, id_col, text_col)
        .groupBy("document")
        .agg(sort_array(collect_set(removed_entry)).alias("removed"))
    )
    key = document_key(id_col, text_col)
    removed = col("removed")
    lines_col = unique_column_name(docs, "lines")
    joined = attach_lookup_column(
        docs, key, hint_shuffle_hash(removed_by_doc), "document", "removed", "removed"
    )
    with_lines = joined.withColumn(
        lines_col, when(removed.isNotNull(), split(text_col, "\n"))
    )
    kept_line_nos = array_except(
        sequence(lit(0), size(lines_col) - 1), removed["line_no"]
    )
    deduped_text = array_join(
        transform(kept_line_nos, lambda line_no: get(lines_col, line_no)), "\n"
    )
    text = when(removed.isNull(), col(text_col)).otherwise(deduped_text)
    output_cols = {text_col: text, "removed": coalesce(removed, array())}
    return with_lines.withColumns(output_cols).drop(lines_col)


def _explode_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row per non-blank line, with the `high` and `low` halves of its 128-bit hash."""
    lines = docs.select(
        document_key(id_col, text_col).alias("document"),
        text_or_empty(text_col).alias("text"),
    ).select("document", posexplode(split("text", "\n")).alias("line_no", "line"))
    # Checking the first character short-circuits the regex for nearly all lines.
    is_non_blank = (F.ascii("line") > ord(" ")) | col("line").rlike(r"\S")
    hash_cols = {"high": xxhash64("line"), "low": xxhash64(lit(1), "line")}
    return lines.filter(is_non_blank).withColumns(hash_cols)


def _compute_signatures(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return one `node` per distinct line, with its `n_copies` and LSH `bands`.

    Shingles are exploded and aggregated in a single codegen stage, so only the MinHash values are
    shuffled. Each value is the minimum of the shingle hashes XORed with a different mask.
    """
    shingle_size, threshold, band_size, miss_rate, _ = config
    n_minhashes = band_size * buckets.required_band_count(
        threshold, band_size, miss_rate
    )
    exploded = (
        lines.selectExpr("high", "low", f"{_UTF16_ENCODE_SQL.format('line')} AS units")
        .withColumn(
            "last", expr(f"greatest(octet_length(units) - {2 * shingle_size} + 1, 1)")
        )
        .withColumn(
            "start", expr(f"explode(sequence(1, last, {2 * SHINGLES_PER_ROW}))")
        )
    )
    hashes = {
        f"hash_{n}": expr(
            f"hash(substring(units, least(start + {2 * n}, last), {2 * shingle_size}))"
        )
        for n in range(SHINGLES_PER_ROW)
    }
    # Golden ratio multiples spread any number of masks evenly across the hash range.
    masks = ((n * 0x9E3779B9) % 2**32 - 2**31 for n in range(1, n_minhashes + 1))
    minhashes = (
        f"min(least({', '.join(f'{name} ^ {mask}' for name in hashes)}))"
        for mask in masks
    )
    bands = (f"xxhash64({', '.join(band)})" for band in batched(minhashes, band_size))
    return (
        exploded.withColumns(hashes)
        .groupBy("high", "low")
        .agg(
            expr("count_if(start = 1) AS n_copies"),
            array(*map(expr, bands)).alias("bands"),
        )
        .withColumn("node", buckets.generate_node_id(col("n_copies")))
    )


def _sorted_shingles(line_col: str, shingle_size: int) -> Column:
    """Return a line's 64-bit shingle hashes in ascending order. A short line is one shingle.

    Sorting makes duplicates adjacent, so they are found much faster than with Spark's set
    functions. The outer lambda binds the encoded line, which Spark would otherwise copy for
    every shingle.
    """
    starts = (
        f"sequence(1, greatest(octet_length(units) - {2 * shingle_size} + 1, 1), 2)"
    )
    hashes = (
        f"transform({starts}, at -> xxhash64(substring(units, at, {2 * shingle_size})))"
    )
    return expr(
        f"sort_array(transform(array({_UTF16_ENCODE_SQL.format(line_col)}), units -> {hashes})[0])"
    )


def _is_new(shingles_col: str, index: str) -> str:
    """Build a SQL predicate for whether `index` is a value's first occurrence in a sorted array."""
    return f"{index} = 0 OR get({shingles_col}, {index}) != get({shingles_col}, {index} - 1)"


def _count_distinct_sorted(shingles_col: str, start: str, per_row: int) -> Column:
    """Count a sorted array's distinct values across rows that each cover `per_row` elements."""
    indicators = (
        f"if({_is_new(shingles_col, f'{start} + {n}')}, 1, 0)" for n in range(per_row)
    )
    return expr(f"sum({' + '.join(indicators)})")


def _verify_edges(
    edges: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Compute `is_link` for each edge using exact Jaccard similarity.

    The result also has the `size` and bitmap of `b`'s shingle set. Each distinct shingle toggles
    one bit of the bitmap. Shingles are never shuffled.
    """

    def get_bit_position(index: str) -> Column:
        position = f"int(pmod(get(of_b, {index}), {64 * BITMAP_WORDS}))"
        return expr(f"if({_is_new('of_b', index)}, {position}, NULL)")

    def build_bitmap_word(n: int) -> Column:
        masks = (f"if({name} >> 6 = {n}, 1L << ({name} & 63), 0L)" for name in bit_cols)
        return expr(f"bit_xor({' ^ '.join(masks)}) AS {_BITMAP_COLUMNS[n]}")

    bit_cols = {
        f"bit_{n}": get_bit_position(f"start + {n}") for n in range(COMPARED_PER_ROW)
    }
    starts = f"sequence(0, greatest(size(of_a), size(of_b)) - 1, {COMPARED_PER_ROW})"
    n_a, n_b = (
        _count_distinct_sorted(side, "start", COMPARED_PER_ROW)
        for side in ("of_a", "of_b")
    )
    n_union = _count_distinct_sorted("of_all", "(start << 1)", 2 * COMPARED_PER_ROW)
    is_link = (
        threshold.denominator * (n_a + n_b - n_union) >= threshold.numerator * n_union
    )
    return (
        edges.withColumns(
            {
                f"of_{side}": _sorted_shingles(f"text_{side}", shingle_size)
                for side in "ab"
            }
        )
        .withColumn("of_all", sort_array(concat("of_a", "of_b")))
        .withColumn("start", explode(expr(starts)))
        .withColumns(bit_cols)
        .groupBy("a", "b")
        .agg(
            is_link.alias("is_link"),
            n_b.alias("size"),
            *map(build_bitmap_word, range(BITMAP_WORDS)),
        )
    )


def _cross_component_edges(
    unresolved: DataFrame, star_edges: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return candidate edges from `is_outsider` members to other components in their buckets.

    Each member gets its bitmap from the verified `star_edges`. The Hamming distance between two
    bitmaps is a lower bound on the number of differing shingles (Sandes, Teodoro and Melo, 2020),
    so the bitmap filter prunes pairs without false negatives.
    """
    threshold = buckets.threshold_as_fraction(config.threshold)
    bitmaps = star_edges.selectExpr(
        "b AS node", "size", *_BITMAP_COLUMNS
    ).dropDuplicates(["node"])
    with_bitmaps = store(unresolved.join(bitmaps, "node"))
    left, right = buckets.build_tiles(with_bitmaps, lit(1), config.block_lines)
    hamming_distance = reduce(
        add, (expr(f"bit_count(a.{word} ^ b.{word})") for word in _BITMAP_COLUMNS)
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    may_match = hamming_distance.cast("long") * max_diff_ratio.denominator <= expr(
        f"(a.size + b.size) * {max_diff_ratio.numerator}"
    )
    return (
        left.alias("a")
        .join(right.alias("b"), buckets.TILE_KEY)
        .filter(expr("a.root < b.root OR NOT b.is_outsider") & may_match)
        .selectExpr("least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b")
        .distinct()
    )
