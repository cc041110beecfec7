import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from orebook.llm import queries
from orebook.llm.mixing import _round_node_fractions, mix_sources, plan_mix
from tests.llm.corpus import read_table_rows, split_words
from tests.support.compare import assert_rows_equal

DOCS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"


def reference_mix_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_query_meets_target_size_for_each_source(spark, data_dir):
    docs = {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, data_dir).collect():
        assert row.size == len(split_words(docs[row.doc_id]["text"]))
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        by_source[docs.pop(row.doc_id)["source"]].append(row)
    assert not docs
    sorted_sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row.size for row in by_source[source]) for source in sorted_sources
    }
    targets = reference_mix_targets(
        sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted_sources)}
    )
    for source, rows in by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        deviation = sum(row.taken for row in rows) - targets[source]
        assert abs(deviation) <= max(row.size for row in rows) / 2


def test_caps_cascade_and_multilevel_rounding_preserves_totals(spark, as_on_a_cluster):
    rng = random.Random(2)
    sources = ["hot"] * 600 + ["tiny"] * 2 + ["small"] * 60 + [None] * 200
    rows = [(n, "w " * rng.randint(1, 40), source) for n, source in enumerate(sources)]
    weights = {"hot": 1.0, "tiny": 9.0, "small": 2.0, None: 1.0}
    docs = spark.createDataFrame(rows, DOCS)
    weights_df = spark.createDataFrame(list(weights.items()), WEIGHTS)
    plan = plan_mix(docs, weights_df, fan_in=5)
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan.collect():
        sizes[row.unit.source] += row.size
        sampled_sizes[row.unit.source] += row.size * row.copies
    targets = reference_mix_targets(sizes, weights)
    assert (
        sampled_sizes["tiny"] == 3 * sizes["tiny"]
        and sampled_sizes["small"] == 3 * sizes["small"]
    )
    assert all(abs(sampled_sizes[source] - targets[source]) <= 20 for source in weights)
    assert_rows_equal(plan_mix(docs.repartition(3), weights_df, fan_in=5), plan)


def test_rounding_preserves_inclusion_probabilities():
    rng = random.Random(3)
    sizes = [1, 7, 20, 3]
    probabilities = [0.2, 0.5, 0.9, 0.35]
    units = {"size": sizes, "n_rows": [1] * 4, "copies": [0] * 4}
    units["mass"] = [size * p for size, p in zip(sizes, probabilities, strict=True)]
    totals = Counter()
    for _ in range(3000):
        rows = _round_node_fractions(
            pa.table(units | {"draw": [rng.random() for _ in sizes]})
        ).to_pylist()
        assert sum(row["mass"] > 0 for row in rows) <= 1
        totals.update(
            {row["size"]: row["copies"] + row["mass"] / row["size"] for row in rows}
        )
    assert [totals[size] / 3000 for size in sizes] == pytest.approx(
        probabilities, abs=0.03
    )


def test_mix_upsamples_rows_and_excludes_empty_or_unweighted_documents(spark):
    included = [(1, "a b", "x"), (1, "a b", "x"), (1, "c d", "x"), (None, "e f", "x")]
    excluded = [
        (2, None, "x"),
        (3, " ", "x"),
        (4, "g h i j", "y"),
        (5, "k l m n", None),
    ]
    weights = spark.createDataFrame([("x", 1.0), ("y", 0.0), ("absent", 4.0)], WEIGHTS)
    assert_rows_equal(
        mix_sources(spark.createDataFrame(included + excluded, DOCS), weights),
        included * 2,
    )
