"""Queries that train and apply models. Test metrics are stored alongside the predictions."""

from pyspark.sql import DataFrame, SparkSession

from orebook.operators.columns import union_all
from orebook.plans.claims.queries import summarize_processes
from orebook.plans.dashboard.queries import holder_portfolios
from orebook.plans.inputs import read_clean, read_history
from orebook.plans.models import area, phase_change, segments, use
from orebook.runtime import run_concurrently


def impute_use(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the use category of every process, including those where it is missing."""
    return use.impute_use(summarize_processes(spark, data_dir)).reported(
        "impute_use", output
    )


def estimate_area(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the area of every claim and flag reported areas that are suspiciously large."""
    return area.estimate_area(read_clean(spark, data_dir)).reported(
        "estimate_area", output
    )


def predict_phase_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each process changes phase by its state's next release."""
    result = phase_change.predict_phase_change(read_history(spark, data_dir))
    return result.reported("predict_phase_change", output)


def holder_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster holders into five segments by portfolio size and diversity."""
    return segments.holder_segments(holder_portfolios(spark, data_dir))


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supervised model with its baseline on the test set."""
    models = {
        "impute_use": lambda: use.impute_use(summarize_processes(spark, data_dir)),
        "estimate_area": lambda: area.estimate_area(read_clean(spark, data_dir)),
        "predict_phase_change": lambda: phase_change.predict_phase_change(
            read_history(spark, data_dir)
        ),
    }
    return union_all(
        result.quality.selectExpr(f"'{name}' AS model_name", "*")
        for name, result in zip(
            models, run_concurrently(spark, *models.values()), strict=True
        )
    )
