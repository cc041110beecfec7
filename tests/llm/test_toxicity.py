import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from orebook.llm import queries
from orebook.llm.ftrl import Ftrl, FtrlParams
from orebook.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    hashed_features,
    score_toxicity,
)
from orebook.sources.tables import read_table
from tests.llm.corpus import column_by_id, documents, random_text
from tests.support.compare import assert_rows_equal
from tests.support.session import get_dataset_dir

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic documents and labels, toxic only if "you" shortly precedes "grub"."""
    rng = random.Random(1)
    word_pairs = [("grub", "you"), ("you", "grub")]
    texts = [
        f"{random_text(rng, 15)} {f' {random_text(rng, 1 + i % 3 // 2)} '.join(word_pairs[i % 2])} {random_text(rng, 9)}"
        for i in range(400)
    ]
    return documents(spark, texts), spark.createDataFrame(
        [(i, i % 2) for i in range(400)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled, shard_bytes=30_000)


def test_ftrl_step_matches_published_update_rule():
    learner = Ftrl(3, FtrlParams(alpha=2.0, beta=1.0, l1=0.6, l2=0.5))
    learner.learn(np.array([0, 2]), np.array([1.0, 4.0]), True)
    slots, weights = learner.nonzero_weights()
    assert slots.tolist() == [2]
    assert weights == pytest.approx([(2.0 - 0.6) / ((1.0 + 2.0) / 2.0 + 0.5)])


def test_features_ignore_case_and_punctuation_and_do_not_span_documents():
    rows, slots = hashed_features(pa.array(["Ça, VA bien!", "", "ça va...bien"]))
    assert slots[rows == 0].tolist() == slots[rows == 2].tolist()
    assert np.bincount(rows).tolist() == [1 + 3 + 2 + 1, 1, 7]


def test_model_learns_skip_grams_and_is_sparse(spark, model):
    scores_df = score_toxicity(
        documents(spark, ["You little GRUB!", "grub little you"]), model
    )
    toxic_score, clean_score = column_by_id(scores_df, "score")
    assert toxic_score > 0.5 > clean_score
    assert len(model.slots) < 20


def test_long_texts_are_scored_without_truncation(spark, model):
    texts = ["la " * 1_000_000 + suffix for suffix in ("you old grub", "grub old you")]
    scores_df = score_toxicity(documents(spark, texts), model)
    assert [score > 0.5 for score in column_by_id(scores_df, "score")] == [True, False]


def test_texts_without_terms_get_the_same_score(spark, model):
    [score] = set(
        column_by_id(score_toxicity(documents(spark, [None, "", "?!"]), model), "score")
    )
    assert 0 < score < 1


def test_training_ignores_partitioning_duplicates_and_null_labels(
    spark, labelled, model
):
    docs_df, labels_df = labelled
    dirty_labels_df = labels_df.union(labels_df).union(
        spark.createDataFrame([(None, 1), (2, None), (3, 0)], LABELS_SCHEMA)
    )
    refit_model = fit_toxicity(
        docs_df.union(docs_df).repartition(7), dirty_labels_df, shard_bytes=30_000
    )
    assert refit_model.slots.tolist() == model.slots.tolist()
    assert refit_model.weights == pytest.approx(model.weights)


def test_model_fit_without_labels_drops_no_documents(labelled):
    docs_df, labels_df = labelled
    empty_model = fit_toxicity(docs_df, labels_df.filter("false"))
    assert set(column_by_id(score_toxicity(docs_df, empty_model), "score")) == {0.5}
    assert drop_toxic(docs_df, empty_model).count() == 400


def test_held_out_recall_and_false_positive_rate(spark):
    dataset_dir = get_dataset_dir("sf0.1")
    held_out_df = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    by_label = held_out_df.join(
        read_table(spark, dataset_dir, "labels"), "doc_id"
    ).groupBy("toxic")
    positive_rates = dict(by_label.agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.005


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = read_table(spark, data_dir, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_rows_equal(
        *(queries.toxicity_scores(spark, str(path)) for path in (tmp_path, data_dir))
    )
