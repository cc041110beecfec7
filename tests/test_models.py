"""Recompute test-set metrics from predictions and check that they match each model's reported metrics."""

from types import SimpleNamespace

import numpy as np
import pytest

from orebook.plans.claims.cleaning import clean_claims
from orebook.plans.claims.summary import summarize_processes
from orebook.plans.dashboard.queries import holder_portfolios
from orebook.plans.history.phases import phase_transitions
from orebook.plans.history.releases import ENTRY_KEY, get_release_entries
from orebook.plans.inputs import read_clean, read_history
from orebook.plans.models import queries
from orebook.plans.models.area import estimate_area
from orebook.plans.models.phase_change import predict_phase_change
from orebook.plans.models.segments import MEASURES, holder_segments
from orebook.plans.models.use import impute_use
from orebook.sinks.targets import ParquetTarget
from tests.support.builders import claim_history, raw_claims
from tests.support.compare import assert_rows_equal
from tests.support.session import get_dataset_dir


def split_train_test(df):
    pdf = df.toPandas()
    return pdf[pdf.subset == "train"], pdf[pdf.subset == "test"]


def roc_area(scores, labels):
    positive_ranks = scores.round(9).rank()[labels]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (~labels).sum()


def test_use_model_is_no_worse_than_substance_baseline_within_tolerance(
    spark, data_dir
):
    processes = summarize_processes(read_clean(spark, data_dir))
    result = impute_use(processes)
    train, test = split_train_test(
        result.predictions.join(processes.drop("uso"), ["numero", "ano"])
    )
    mode_by_substance = train.groupby("subs").uso.agg(lambda uses: min(uses.mode()))
    baseline = (
        test.subs.map(mode_by_substance).fillna(min(train.uso.mode())) == test.uso
    ).mean()
    accuracy = (test.predicted_uso == test.uso).mean()
    assert (
        test.numero.str[-1].isin(["0", "5"]).all()
        and test.predicted_uso.isin(train.uso).all()
    )
    assert accuracy >= baseline - 0.05
    assert_rows_equal(result.quality, [("accuracy", len(test), accuracy, baseline)])


def test_area_model_outperforms_substance_baseline(spark, data_dir):
    clean_df = read_clean(spark, data_dir)
    result = estimate_area(clean_df)
    train, test = split_train_test(
        result.predictions.join(clean_df.select("rec_id", "subs"), "rec_id")
    )
    log_areas = np.log(train.area_ha)
    log_predictions = np.log(test.expected_ha), test.subs.map(
        log_areas.groupby(train.subs).mean()
    )
    log_rmse, baseline = (
        np.sqrt(
            ((predicted.fillna(log_areas.mean()) - np.log(test.area_ha)) ** 2).mean()
        )
        for predicted in log_predictions
    )
    assert log_rmse < baseline
    assert (train.suspicious == (train.area_ha > 100 * train.expected_ha)).all()
    assert_rows_equal(result.quality, [("log_rmse", len(test), log_rmse, baseline)])


def test_phase_change_model_outperforms_phase_baseline(spark, data_dir):
    history = read_history(spark, data_dir)
    result = predict_phase_change(history)
    entries = get_release_entries(history, ["fase"])
    train, test = split_train_test(result.predictions.join(entries, list(ENTRY_KEY)))
    labels = train.changed.astype(float)
    change_rates = test.fase.map(labels.groupby(train.fase).mean()).fillna(
        labels.mean()
    )
    auc, baseline = (
        roc_area(s, test.changed.astype(bool)) for s in (test.probability, change_rates)
    )
    assert auc > baseline
    assert (
        len(train) + len(test)
        == phase_transitions(history).groupBy().sum("n_steps").first()[0]
    )
    assert result.quality.first()[2:] == pytest.approx((auc, baseline), abs=1e-3)


def test_held_out_labels_do_not_leak_into_training(spark):
    def predict_areas(held_out_area):
        records = [
            {"numero": n, "area_ha": float(n), "subs": f"S{n % 2}"}
            for n in (1, 2, 3, 4)
        ]
        raw_df = raw_claims(spark, *records, {"numero": 5, "area_ha": held_out_area})
        return estimate_area(clean_claims(raw_df)).predictions.select(
            "rec_id", "expected_ha"
        )

    assert_rows_equal(predict_areas(1.0), predict_areas(1e9))


@pytest.mark.parametrize(("numero", "use", "area"), [(1, "JOIA", 1.0), (5, None, None)])
def test_models_handle_single_row_or_empty_training_set(spark, numero, use, area):
    clean_df = clean_claims(raw_claims(spark, {"numero": numero}))
    assert (
        impute_use(summarize_processes(clean_df)).reported("use").first().predicted_uso
        == use
    )
    assert estimate_area(clean_df).reported("area").first()[-2:] == (area, False)


def test_history_without_transitions_gets_default_probability(spark):
    predictions = predict_phase_change(claim_history(spark, (1, {}))).reported("phases")
    assert_rows_equal(
        predictions.select("subset", "changed", "probability"),
        [("unlabelled", None, 0.5)],
    )


def test_holder_clustering_converges(spark, data_dir):
    portfolios = holder_portfolios(spark, data_dir)
    holders = holder_segments(portfolios).join(portfolios, "nome").toPandas()
    features = np.log1p(holders[list(MEASURES)].clip(lower=0).replace(np.inf, 0))
    centroids = features.groupby(holders.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4] and len(holders) == portfolios.count()
    )
    assert (distances.argmin(axis=1) == holders.segment).mean() >= 0.98
    assert np.allclose(distances[holders.index, holders.segment], holders.distance)


def test_quality_report_covers_each_supervised_model(spark):
    report = queries.model_quality(spark, get_dataset_dir("sf0.001"))
    assert sorted(row.metric for row in report.collect()) == [
        "accuracy",
        "log_rmse",
        "roc_area",
    ]


def test_quality_metrics_are_stored_with_predictions(spark, tmp_path):
    predictions = queries.impute_use(spark, get_dataset_dir("sf0.001"), str(tmp_path))
    stored_predictions, metrics = ParquetTarget(spark, str(tmp_path)).read_together(
        "predictions", "quality"
    )
    assert stored_predictions.count() == predictions.count() > 0
    assert metrics.count() == 1


def test_persistently_empty_cluster_raises(spark, monkeypatch):
    stub_model = SimpleNamespace(summary=SimpleNamespace(clusterSizes=[9, 0]))
    monkeypatch.setattr("pyspark.ml.clustering.KMeans.fit", lambda *_: stub_model)
    with pytest.raises(RuntimeError, match="stayed empty"):
        queries.holder_segments(spark, get_dataset_dir("sf0.001"))
