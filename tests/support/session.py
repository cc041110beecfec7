"""Spark session setup and dataset locations for tests."""

import os
from pathlib import Path

from pyspark.sql import SparkSession


def start_session() -> SparkSession:
    """Start a local session in a time zone with DST. Results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "6g",
    }
    spark = SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    spark.sparkContext.setLogLevel("FATAL")
    return spark


def get_dataset_dir(name: str) -> str:
    """Return the path of the named dataset under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def list_dataset_names() -> list[str]:
    """List the mid-sized dataset and, if present, its variant with extra nulls and duplicates."""
    return ["sf0.01", *(["odd"] if Path(get_dataset_dir("odd")).is_dir() else [])]
