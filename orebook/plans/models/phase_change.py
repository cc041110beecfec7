"""Predict which processes will change phase by the next release."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from orebook.plans.claims.events import split_event
from orebook.plans.history.releases import (
    ENTRY_KEY,
    get_entries_with_neighbours,
    build_release_calendar,
)
from orebook.plans.models.fitting import ModelDataset, ModelResult, with_group_mean

# All features are known as of the entry's release, which avoids target leakage.
# The last word of an event description is its outcome.
_FEATURES = {
    "fase": "fase",
    "outcome": "upper(substring_index(desc_ult, ' ', -1))",
    "news": (
        "CASE WHEN before IS NULL THEN 'arrived' WHEN NOT fase <=> before.fase THEN 'moved' "
        "WHEN NOT ult_evento <=> before.ult_evento THEN 'event' ELSE 'quiet' END"
    ),
}


def predict_phase_change(history_df: DataFrame) -> ModelResult:
    """Predict each entry's probability of a phase change at the next release (logistic regression).

    Transitions into a state's latest release form the test set, and entries in that release are
    unlabelled. The quality metric is ROC AUC. The baseline predicts the change rate of the entry's
    current phase.
    """
    latest_at = F.max("released_at").over(Window.partitionBy("uf"))
    calendar_df = build_release_calendar(history_df).withColumn("latest_at", latest_at)
    subset = "CASE WHEN next_at IS NULL THEN 'unlabelled' WHEN next_at = latest_at THEN 'test'"
    split_df = (
        split_event(
            get_entries_with_neighbours(history_df, calendar_df, ["fase", "ult_evento"])
        )
        .filter("fase IS NOT NULL AND (next_at IS NULL OR after.fase IS NOT NULL)")
        .selectExpr(
            "*", f"{subset} ELSE 'train' END AS subset", "fase != after.fase AS changed"
        )
    )
    dataset = ModelDataset(split_df, _FEATURES, keep=[*ENTRY_KEY, "changed"])
    train_df = dataset.training_cells(col("changed").cast("double"))
    n_rows, rate = train_df.selectExpr(
        "sum(weight)", "sum(label * weight) / sum(weight)"
    ).first()
    if rate in (None, 0, 1):
        scored_df = dataset.rows.withColumn(
            "probability", lit(0.5 if rate is None else rate)
        )
    else:
        regression = LogisticRegression(
            weightCol="weight",
            regParam=2 / n_rows,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        probability = vector_to_array("probability")[1].alias("probability")
        scored_df = dataset.fit_and_score(regression, train_df, probability)

    test_df = scored_df.filter("subset = 'test'").withColumnRenamed(
        "probability", "model"
    )
    quality_df = compute_roc_auc(with_group_mean(test_df, train_df, "fase", rate))
    return ModelResult(
        scored_df.select(*ENTRY_KEY, "subset", "changed", "probability"), quality_df
    )


def compute_roc_auc(test_df: DataFrame) -> DataFrame:
    """Compute ROC AUC for `model` and `baseline` against the `changed` label. Ties count as half.

    Scores are rounded to six decimals, which caps each window partition at about a million rows.
    """
    negatives_below = (
        "sum(n_stayed) OVER (PARTITION BY scorer ORDER BY score) - n_stayed / 2"
    )
    return (
        test_df.unpivot("changed", ["model", "baseline"], "scorer", "score")
        .groupBy("scorer", F.round("score", 6).alias("score"))
        .agg(
            expr("count_if(changed) AS n_changed"),
            expr("count_if(NOT changed) AS n_stayed"),
        )
        .withColumn("wins", expr(f"n_changed * ({negatives_below})"))
        .groupBy("scorer")
        .agg(
            expr("sum(n_changed + n_stayed) AS n"),
            expr(
                "try_divide(sum(wins), double(sum(n_changed)) * sum(n_stayed)) AS area"
            ),
        )
        .selectExpr(
            "'roc_area' AS metric",
            "coalesce(max(n), 0) AS n_test",
            "max(area) FILTER (WHERE scorer = 'model') AS model",
            "max(area) FILTER (WHERE scorer = 'baseline') AS baseline",
        )
    )
