"""Estimate claim areas to impute missing values and detect unit errors."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, ln

from orebook.functions.numbers import is_positive
from orebook.plans.models.fitting import (
    ModelDataset,
    ModelResult,
    split_by_process,
    with_group_mean,
)

# Square metres entered as hectares inflate the area 10,000x; 100x is the log-scale midpoint.
OUTLIER_FACTOR = 100

_FEATURES = {
    "subs": "subs",
    "fase": "upper(trim(fase))",
    "use_alone": "IF(subs IS NULL, coalesce(uso, ''), NULL)",
}


def estimate_area(clean_df: DataFrame) -> ModelResult:
    """Predict each clean claim's area using ridge regression of log area on substance and phase.

    The quality metric is the RMSE of log area on held-out processes. The baseline predicts the
    geometric mean area per substance.
    """
    split_df = clean_df.withColumn("subset", split_by_process(is_positive("area_ha")))
    dataset = ModelDataset(split_df, _FEATURES, keep=["rec_id", "area_ha"])
    train_df = dataset.training_cells(ln("area_ha"), averaged=True)
    n_rows, label_mean, label_range = train_df.selectExpr(
        "sum(weight)", "sum(label * weight) / sum(weight)", "max(label) - min(label)"
    ).first()
    if label_range:
        regression = LinearRegression(
            weightCol="weight",
            regParam=1 / n_rows,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        scored_df = dataset.fit_and_score(regression, train_df, col("prediction"))
    else:
        scored_df = dataset.rows.withColumn(
            "prediction", lit(label_mean).cast("double")
        )

    predictions_df = scored_df.selectExpr(
        "rec_id",
        "subset",
        "area_ha",
        "exp(prediction) AS expected_ha",
        f"(subset != 'unlabelled' AND area_ha > {OUTLIER_FACTOR} * exp(prediction)) IS TRUE "
        "AS suspicious",
    )
    test_df = scored_df.filter("subset = 'test'")
    quality_df = with_group_mean(test_df, train_df, "subs", label_mean).selectExpr(
        "'log_rmse' AS metric",
        "count(*) AS n_test",
        "sqrt(avg(pow(prediction - ln(area_ha), 2))) AS model",
        "sqrt(avg(pow(baseline - ln(area_ha), 2))) AS baseline",
    )
    return ModelResult(predictions_df, quality_df)
