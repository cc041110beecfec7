import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from orebook.llm import buckets, frames, queries, statements
from orebook.llm.minhash import Shingles
from orebook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from orebook.llm.union_find import UnionFind
from tests.llm.corpus import (
    brute_force_components,
    documents,
    replace_random_words,
    random_text,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal


def shingle_set(text, size):
    words = split_words(text and text.encode().lower().decode())
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def test_query_matches_sql(spark, data_dir):
    result = queries.near_duplicates(spark, data_dir)
    assert_matches_sql(result, statements.NEAR_DUPLICATES, data_dir)


def test_components_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(11)
    original = random_text(rng, 120)
    long_text = random_text(rng, 400_000)
    variants = [
        replace_random_words(rng, original, rng.randint(1, 7)) for _ in range(150)
    ]
    # These are more similar to their parent variant than to any bucket's centre node.
    variants += [replace_random_words(rng, variant, 3) for variant in variants]
    chain = [numbered_words(4 * n, 4 * n + 60) for n in range(30)]
    threshold_cases = [
        numbered_words(500, 522),
        numbered_words(500, 519),
        numbered_words(600, 621),
        numbered_words(600, 618),
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "a",
        "A",
        "a b",
        "a\tB",
        "É",
        "é",
        long_text,
        f"{long_text} x",
    ]
    texts = [original] * 150 + variants + chain + threshold_cases + edge_cases
    rng.shuffle(texts)
    shingles = {n: shingle_set(text, 3) for n, text in enumerate(texts)}
    components = brute_force_components(shingles, "0.85")
    small_block_config = SimilarityConfig(
        shingle_size=3, threshold=0.85, block_shingles=4000
    )
    result = near_duplicate_components(documents(spark, texts), small_block_config)
    assert_rows_equal(
        result,
        [(n, len(shingles[n]), components[n], components[n] == n) for n in shingles],
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = numbered_words(0, 99)
    text_b = numbered_words(200, 299)
    expected = [(5, text_a), (5, text_a), (None, text_b), (7, "apart"), (None, None)]
    rows = [*expected, (None, f"{text_a} x"), (7, f"{text_a} y"), (7, f"{text_a} y")]
    assert_rows_equal(
        drop_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")),
        expected,
    )


@pytest.mark.parametrize("n_words", [3, 30, 3000])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    starts = [
        10_000 * pair + shift for pair in range(100) for shift in (0, n_words // 3)
    ]
    signatures = Shingles(
        pa.array([numbered_words(n, n + n_words) for n in starts]), 1
    ).signatures(120)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)
    assert not np.any(signatures[:-2] == signatures[2:])


def test_skewed_bucket_produces_one_edge_per_member(spark, as_on_a_cluster):
    bands = expr("array(if(id % 3 = 2, -1, id), 100000 + id div 2)").alias("bands")
    members = buckets.bucket_members(
        spark.range(9000).select(col("id").alias("node"), bands)
    )
    expected = [(2, n) for n in range(5, 9000, 3)] + [
        (n, n + 1) for n in range(0, 9000, 2)
    ]
    assert_rows_equal(buckets.star_edges(members), expected)


@pytest.mark.parametrize("word_bits", [1, frames.FILTER_WORD_BITS])
def test_bloom_filter_join_is_exact_even_when_saturated(spark, monkeypatch, word_bits):
    monkeypatch.setattr(frames, "FILTER_WORD_BITS", word_bits)
    small_df = spark.range(0, 30_000, 7)
    assert_rows_equal(
        frames.bloom_filter_join(spark.range(20_000), small_df, ["id"]),
        small_df.filter("id < 20000"),
    )


def test_union_find_merges_long_chain_across_two_batches(spark):
    nodes = random.Random(12).sample(range(300), 300)
    edges = spark.createDataFrame(
        list(zip(nodes, nodes[1:], strict=False)), "a long, b long"
    )
    union_find = UnionFind(spark)
    union_find.union(edges.filter("a % 9 > 0"))
    union_find.union(edges.filter("a % 9 = 0"))
    assert_rows_equal(union_find.pointers, [(node, 0) for node in range(1, 300)])
