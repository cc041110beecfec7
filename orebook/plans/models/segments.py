"""Cluster holders into segments by portfolio size and diversity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, log1p, when

from orebook.functions.numbers import is_positive
from orebook.runtime import materialize

MEASURES = ("n_processes", "area_ha", "n_substances", "n_states")
MAX_KMEANS_ATTEMPTS = 10


def holder_segments(portfolios_df: DataFrame, n_segments: int = 5) -> DataFrame:
    """Assign each holder a k-means `segment` and compute its `distance` from the centroid.

    Portfolios differ by orders of magnitude, so each measure is transformed with ln(1 + x).
    """
    logs = [
        when(is_positive(name), log1p(name)).otherwise(0).alias(name)
        for name in MEASURES
    ]
    features_df = materialize(portfolios_df.select("nome", *logs))
    n_distinct = len(features_df.select(*MEASURES).distinct().take(n_segments))
    if n_distinct < 2:
        return features_df.selectExpr("nome", "0 AS segment", "0D AS distance")
    clustered_df = _run_kmeans(features_df, n_distinct)
    centroids_df = clustered_df.groupBy("segment").agg(
        *(avg(m).alias(f"mean_{m}") for m in MEASURES)
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in MEASURES)
    # The centroids are safe to broadcast: there is only one row per segment.
    joined_df = clustered_df.join(broadcast(centroids_df), "segment")
    return joined_df.selectExpr(
        "nome", "segment", f"sqrt({squared_distance}) AS distance"
    )


def _run_kmeans(df: DataFrame, n_segments: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    vectors_df = VectorAssembler(
        inputCols=list(MEASURES), outputCol="features"
    ).transform(df)
    for seed in range(MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=n_segments, predictionCol="segment", seed=seed, maxIter=300, tol=1e-3
        )
        model = kmeans.fit(vectors_df)
        if all(model.summary.clusterSizes):
            return model.transform(vectors_df)
    raise RuntimeError(
        f"a segment stayed empty in each of {MAX_KMEANS_ATTEMPTS} starts"
    )
