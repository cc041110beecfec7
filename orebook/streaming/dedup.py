"""Deduplication for streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Requires the update output mode. `dropDuplicates` would shuffle every duplicate of a row to one
    task, whereas partial aggregation combines duplicates before the shuffle. Each micro-batch has
    a single timestamp, checkpointed for replays, so a row is new if and only if all its
    occurrences share the same timestamp.
    """
    return (
        stream_df.withColumn("_batch_at", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(expr("min(_batch_at) = max(_batch_at) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
