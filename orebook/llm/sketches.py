"""DDSketch (Masson, Rim and Lee, 2019), a mergeable quantile sketch, stored as a DataFrame.

Values are counted in buckets that grow geometrically, so a sketch has a few thousand rows at most
and merging is a sum. Unlike sampling-based sketches, the result does not depend on row order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

# Maximum relative error of a quantile. Values below `MIN_MAGNITUDE` are clamped to that minimum.
RELATIVE_ERROR = 0.005
MIN_MAGNITUDE = 1e-6

_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key from the non-null values, as rows of `bucket` and `count`."""
    bucket = ceil(
        log(greatest(value_col, lit(MIN_MAGNITUDE))) / math.log(_GROWTH_FACTOR)
    )
    return df.dropna(subset=value_col).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by key. The result is identical to sketching all the underlying values."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's value count `n` and one quantile column per named probability in [0, 1]."""
    key_window = Window.partitionBy(*keys)
    cumulative = sketches.withColumns(
        {
            "n": F.sum("count").over(key_window),
            "reached": F.sum("count").over(key_window.orderBy("bucket")),
        }
    )
    bucket_value = 2 * F.pow(_GROWTH_FACTOR, "bucket") / (1 + _GROWTH_FACTOR)
    return cumulative.groupBy(*keys, "n").agg(
        *(
            F.min(when(col("reached") >= probability * col("n"), bucket_value)).alias(
                name
            )
            for name, probability in probabilities.items()
        )
    )
