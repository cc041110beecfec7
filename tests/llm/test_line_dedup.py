import random
import re

from orebook.llm import frames, queries
from orebook.llm.line_dedup import LineSimilarityConfig, drop_duplicate_lines
from orebook.runtime import materialize
from tests.llm.corpus import (
    brute_force_components,
    documents,
    replace_random_words,
    random_text,
    read_table_rows,
    split_words,
)
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.session import get_dataset_dir


def brute_force_line_dedup(texts):
    """Return each document's ID, deduplicated text and removed lines with their kept positions."""
    first_seen = {}
    for doc_id, text in sorted(texts.items()):
        for line_no, line in enumerate((text or "").split("\n")):
            if split_words(line):
                first_seen.setdefault(line, (doc_id, line_no))
    shingles = {
        position: {line[n : n + 10] for n in range(max(len(line) - 9, 1))}
        for line, position in first_seen.items()
    }
    components = brute_force_components(shingles, "0.8")
    rows = []
    for doc_id, text in texts.items():
        lines = dict(enumerate((text or "").split("\n")))
        kept_positions = {
            n: components[first_seen[line]]
            for n, line in lines.items()
            if line in first_seen
        }
        removed = {
            n: position
            for n, position in kept_positions.items()
            if position != (doc_id, n)
        }
        deduplicated = "\n".join(line for n, line in lines.items() if n not in removed)
        rows.append(
            (
                doc_id,
                text and deduplicated,
                [(n, *position) for n, position in removed.items()],
            )
        )
    return rows


def test_query_matches_brute_force_without_python_udfs(spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(frames, "materialize", record_plan_and_materialize)
    dataset_dir = get_dataset_dir("sf0.001")
    result = record_plan_and_materialize(queries.deduplicated_lines(spark, dataset_dir))
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(dataset_dir, "documents")
    }
    assert_rows_equal(result.drop("n_removed"), brute_force_line_dedup(texts))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|ExistingRDD", "".join(plans)
    )


def test_large_near_duplicate_cluster_matches_brute_force(spark, as_on_a_cluster):
    rng = random.Random(13)
    original = random_text(rng, 60)
    long_text = random_text(rng, 50_000)
    variants = [
        replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(120)
    ]
    variants += [replace_random_words(rng, variant, 2) for variant in variants]
    texts = [f"{variant}\n\n{original}\n{random_text(rng, 9)}" for variant in variants]
    texts += [None, "", "\n", " \r\n \r\n", "ok\nok\nOK", "ok", "😀é" * 30, "é😀" * 40]
    texts += [long_text, long_text[9:]]
    rng.shuffle(texts)
    high_recall_config = LineSimilarityConfig(miss_rate=1e-6, block_lines=40)
    result = drop_duplicate_lines(documents(spark, texts), high_recall_config)
    assert_rows_equal(result, brute_force_line_dedup(dict(enumerate(texts))))


def test_recall_is_high_for_pairs_just_above_threshold(spark):
    rng = random.Random(14)
    lines = [random_text(rng, 40)[:108] for _ in range(1000)]
    result = drop_duplicate_lines(
        documents(spark, [f"{line}\n{line[:89]}" for line in lines])
    )
    assert result.where("size(removed) = 1").count() >= 985


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a\nb"),
        (2, "a\nc"),
        (2, "a\nc"),
        (3, "c\nd"),
        (3, "e\na"),
        (None, None),
    ]
    result = drop_duplicate_lines(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    expected = [(None, "b"), (2, "a\nc"), (2, "a\nc"), (3, "d"), (3, "e"), (None, None)]
    assert_rows_equal(result.drop("removed"), expected)


def test_counts_duplicate_shingles_once_and_handles_invalid_utf8(spark):
    # Synthetic lines; the last two deliberately end in invalid UTF-8 bytes.
    line = random_text(random.Random(15), 30).encode()
    texts = [
        b"tick tock " * 3,
        b"tick tock " * 90,
        line + b"\xff",
        line + b"\xed\xa0\x80",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text binary")
    result = drop_duplicate_lines(docs.selectExpr("doc_id", "string(text) AS text"))
    assert_rows_equal(
        result.select("doc_id", "removed.keep_id"),
        [(0, []), (1, [0]), (2, []), (3, [2])],
    )
