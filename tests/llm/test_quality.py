import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from orebook.llm import queries, sketches
from orebook.llm.quality import drop_low_quality, evaluate_quality, fit_outlier_bounds
from orebook.sources.tables import read_table
from tests.llm.corpus import documents, random_text, read_table_rows, split_words
from tests.support.compare import assert_rows_equal
from tests.support.session import get_dataset_dir

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)


def test_query_metrics_match_reference(spark, data_dir):
    docs = read_table_rows(data_dir, "documents")
    result = queries.quality_verdicts(spark, data_dir)
    expected = [
        (doc["doc_id"], *reference_quality_metrics(doc["text"])) for doc in docs
    ]
    assert_rows_equal(result.select(*BASE_COLUMNS, "base_failed"), expected)
    assert result.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_edge_case_metrics_match_reference(spark):
    rng = random.Random(9)
    fragments = ["a ", "a ", "a\n", "b", " ", "\n", "\r\x0b", "\xa0", "#😀", "\x1c"]
    texts = [None, "", "\n \n \n", "a " * 6, random_text(rng, 400_000)]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(2000)
    ]
    result = evaluate_quality(documents(spark, texts), group_cols=())
    expected = [(n, *reference_quality_metrics(text)) for n, text in enumerate(texts)]
    assert_rows_equal(result.select(*BASE_COLUMNS, "base_failed"), expected)


def test_filter_agrees_with_quality_labels(spark):
    dataset_dir = get_dataset_dir("sf0.1")
    result = queries.quality_verdicts(spark, dataset_dir).filter("NOT base_failed")
    by_label = result.join(read_table(spark, dataset_dir, "labels"), "doc_id").groupBy(
        "quality"
    )
    pass_rates = dict(by_label.agg(avg(col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.02


def test_thresholds_are_per_group_with_fallback_for_small_groups(
    spark, as_on_a_cluster
):
    rng = random.Random(10)

    def make_code_text():
        return random_text(rng, 60).replace(" ", "&& ")

    inliers = [(random_text(rng, 60), "en", "news") for _ in range(300)]
    inliers += [(make_code_text(), "en", "code") for _ in range(60)]
    inliers += [(make_code_text(), None, None) for _ in range(60)] + [
        (make_code_text(), None, "rare")
    ]
    outliers = [(make_code_text(), "en", "news"), (make_code_text(), "en", "rare")]
    rows = [(n, *row) for n, row in enumerate(inliers + outliers)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string"
    )
    failed = evaluate_quality(docs).filter("NOT kept").collect()
    assert sorted(row.doc_id for row in failed) == [len(inliers), len(inliers) + 1]
    assert all("symbols" in row.outliers for row in failed)
    assert_rows_equal(
        drop_low_quality(docs, fit_outlier_bounds(docs)), rows[: len(inliers)]
    )


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 5000)
    rows = [(n % 7, value) for n, value in enumerate([*values.tolist(), None])]
    df = spark.createDataFrame(rows, "part int, value double").withColumn("key", lit(0))
    merged = sketches.merge(sketches.sketch(df, ["key", "part"], "value"), ["key"])
    assert_rows_equal(merged, sketches.sketch(df, ["key"], "value"))
    [row] = sketches.quantiles(merged, ["key"], {"low": 0.1, "high": 0.99}).collect()
    exact_quantiles = np.quantile(values, [0.1, 0.99], method="inverted_cdf")
    assert row.n == 5000
    assert [row.low, row.high] == pytest.approx(
        exact_quantiles, rel=sketches.RELATIVE_ERROR
    )
