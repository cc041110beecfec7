"""Shared utilities for supervised models: train/test split, feature hashing and evaluation."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, when

from orebook.operators.joins import lookup_join
from orebook.runtime import materialize, scratch_folder
from orebook.sinks.targets import ParquetTarget, publish_tables

logger = logging.getLogger(__name__)

# Feature hashing avoids collecting a vocabulary of categorical values.
NUM_HASH_FEATURES = 1 << 14


class ModelResult(NamedTuple):
    """A model's `predictions` and one `quality` row of test metrics for the model and baseline."""

    predictions: DataFrame
    quality: DataFrame

    def reported(self, model_name: str, output: str | None = None) -> DataFrame:
        """Publish the `predictions` and `quality` tables together and return the predictions.

        Writes to the Parquet target `output`, defaulting to a scratch folder named after the model.
        """
        spark = self.predictions.sparkSession
        output = output or scratch_folder(spark, model_name)
        tables = publish_tables(self._asdict(), ParquetTarget(spark, output))
        logger.info(
            "%s, stored in %s: %s",
            model_name,
            output,
            tables["quality"].first().asDict(),
        )
        return tables["predictions"]


def split_by_process(is_labelled: Column) -> Column:
    """Assign each row to the train, test or unlabelled `subset`.

    Holds out 20% of process numbers, so no process leaks between train and test.
    """
    is_held_out = col("numero").rlike(r"[05]\z")
    subset = when(is_held_out, "test").otherwise("train")
    return when(is_labelled, subset).otherwise("unlabelled")


class ModelDataset:
    """Rows with a `subset` and categorical features, materialized once for training and scoring.

    A `cell` is a distinct combination of feature values. Models train on weighted cells and score
    each cell once, so their cost scales with feature cardinality rather than row count.
    """

    def __init__(self, df: DataFrame, features: Mapping[str, str], keep: Sequence[str]):
        features_sql = ", ".join(
            f"string({sql}) AS {name}" for name, sql in features.items()
        )
        self.rows = materialize(
            df.selectExpr(*keep, "subset", f"struct({features_sql}) AS cell")
        )
        self._hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        )

    def training_cells(self, label: Column, averaged: bool = False) -> DataFrame:
        """Group training rows by `cell` and `label`, using the row count as `weight`.

        If `averaged` is set, group by `cell` only and use the mean label.
        """
        train_df = self.rows.filter("subset = 'train'").withColumn("label", label)
        weight = count("*").alias("weight")
        if averaged:
            return materialize(
                train_df.groupBy("cell").agg(avg("label").alias("label"), weight)
            )
        return materialize(train_df.groupBy("cell", "label").agg(weight))

    def fit_and_score(
        self, estimator: Estimator, train_df: DataFrame, output: Column
    ) -> DataFrame:
        """Fit `estimator` on the training cells and add its `output` column to every row."""
        model = estimator.fit(self._vectors(train_df))
        scores_df = model.transform(self._vectors(self.rows.select("cell").distinct()))
        return lookup_join(
            self.rows, materialize(scores_df.select("cell", output)), ["cell"]
        )

    def _vectors(self, cells_df: DataFrame) -> DataFrame:
        return self._hasher.transform(cells_df.select("*", "cell.*"))


def with_group_mean(
    df: DataFrame, train_df: DataFrame, feature: str, default: float
) -> DataFrame:
    """Add `baseline`: the mean training label per `feature` value, falling back to `default`."""
    group = col("cell")[feature].alias("group")
    means_df = train_df.groupBy(group).agg(
        expr("sum(label * weight) / sum(weight) AS baseline")
    )
    joined_df = lookup_join(df.select("*", group), means_df, ["group"], "left")
    return joined_df.withColumn("baseline", coalesce("baseline", lit(default)))
