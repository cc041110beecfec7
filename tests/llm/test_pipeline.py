from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orebook.runtime import materialize
from orebook.sources.tables import read_table
from tests.llm.corpus import brute_force_components, read_table_rows, split_words
from tests.llm.test_near_dedup import shingle_set
from tests.support.session import get_dataset_dir


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Collect the pipeline's input rows and each stage's output rows, keyed by stage name."""
    docs = read_table(spark, data_dir, "documents")
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows):
    return sorted(row.doc_id for row in rows)


def test_all_stages_except_last_return_subset_of_input_rows(results):
    *row_sets, _ = map(set, (map(repr, rows) for rows in results.values()))
    assert all(
        after < before for before, after in zip(row_sets, row_sets[1:], strict=False)
    )


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(results, data_dir):
    kept_ids = set(ids(results["toxicity"]))
    labels = read_table_rows(data_dir, "labels")
    confusion_matrix = Counter(
        (label["toxic"], label["doc_id"] in kept_ids) for label in labels
    )
    assert confusion_matrix[1, False] > 4 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] > 100 * confusion_matrix[0, False]


def test_exact_dedup_keeps_lowest_id_per_text(results):
    min_id_by_text = {
        row.text or "": row.doc_id for row in sorted(results["toxicity"], reverse=True)
    }
    assert ids(results["exact_dedup"]) == sorted(min_id_by_text.values())


def test_near_dedup_keeps_one_document_per_component(results):
    shingles = {row.doc_id: shingle_set(row.text, 5) for row in results["exact_dedup"]}
    assert ids(results["near_dedup"]) == sorted(
        set(brute_force_components(shingles, "0.8").values())
    )


def test_mix_preserves_corpus_size_by_upsampling(results):
    before = results["near_dedup"]
    after = results["mix_sources"]
    sizes = [
        sum(len(split_words(row.text)) for row in rows) for rows in (before, after)
    ]
    assert sizes[1] == pytest.approx(sizes[0], rel=0.02)
    assert 1 < max(Counter(ids(after)).values()) <= 3


def test_every_mixed_row_is_tokenized_and_round_trips(results):
    assert ids(results["byte_bpe"]) == ids(results["mix_sources"])
    assert all(row.round_trips and row.n_tokens > 0 for row in results["byte_bpe"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        schema = pq.read_schema(f"{get_dataset_dir('sf0.001')}/{name}")
        pq.write_table(schema.empty_table(), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
