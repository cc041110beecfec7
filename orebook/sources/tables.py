"""Readers for the directory of named Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from orebook.runtime import collect_bounded

MAX_STATE_CODES = 26 * 26


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_states(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the valid two-letter state codes from the `state_codes` table, sorted."""
    codes_df = spark.read.schema("uf string").parquet(f"{data_dir}/state_codes.parquet")
    return sorted(
        row.uf for row in collect_bounded(codes_df, MAX_STATE_CODES, "state codes")
    )
