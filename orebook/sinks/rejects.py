"""Quarantine storage for the pages, files and rows that jobs reject."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from orebook.operators.columns import tag_source, union_all
from orebook.runtime import (
    empty_table,
    materialize,
    new_id,
    save_parquet,
    scratch_folder,
)
from orebook.storage import child_names, qualify_path


class RejectLog:
    """One append-only Parquet table per kind of reject, under `<root>/<kind>/report_id=<id>`."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            qualify_path(spark, root) if root else scratch_folder(spark, "rejects")
        )

    def set_aside(self, kind: str, df: DataFrame) -> DataFrame:
        """Quarantine `df`, which must have a `reason` column, and return it materialized.

        Rows already logged in a previous report are not written again, so replaying a batch or
        reprocessing the same bad file does not change the totals.
        """
        folder = f"{self.root}/{kind}"
        report_path = f"{folder}/report_id={new_id()}"
        if not child_names(folder):
            return save_parquet(df, report_path)
        df = materialize(df)
        existing_df = self.spark.read.schema(df.schema).parquet(folder)
        # Exclude doubles from the key because floating-point sums can vary slightly between runs.
        dedup_key = struct(
            *(name for name, data_type in df.dtypes if data_type != "double")
        )
        existing_keys = existing_df.select(dedup_key.alias("_known"))
        df.join(existing_keys, dedup_key == col("_known"), "left_anti").write.parquet(
            report_path
        )
        return df

    def read(self, kind: str) -> DataFrame:
        """Read the rejects of the given kind across all reports."""
        return self.spark.read.parquet(f"{self.root}/{kind}", mergeSchema=True)

    def totals(self) -> DataFrame:
        """Count rejected rows across all reports by `kind` and `reason`."""
        reason_dfs = [
            tag_source(self.read(kind).select("reason"), "kind", kind)
            for kind in child_names(self.root)
        ]
        rejects_df = union_all(
            [empty_table(self.spark, "kind string, reason string"), *reason_dfs]
        )
        return rejects_df.groupBy("kind", "reason").agg(count("*").alias("n_rows"))
