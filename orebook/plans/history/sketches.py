"""Approximate distinct counts over the history, using sketches to avoid shuffling every key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from orebook.operators.columns import union_all
from orebook.plans.history.releases import RELEASE_KEY
from orebook.register import PLACEHOLDER, PROCESS_KEY

# 2**14 buckets give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_distinct_counts(
    history: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Count rows and estimate distinct processes and holders at `release`, `state` and `all` grain.

    One scan builds HyperLogLog sketches per release, which are merged for the coarser grains.
    """
    # Hash values first so empty strings are counted; the sketch would otherwise skip them.
    process_hash = when(isnotnull("numero") & isnotnull("ano"), xxhash64(*PROCESS_KEY))
    holder_hash = when(col("nome") != PLACEHOLDER, xxhash64("nome"))
    release_sketches = history.groupBy(*RELEASE_KEY).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(process_hash, sketch_bits).alias("processes"),
        hll_sketch_agg(holder_hash, sketch_bits).alias("holders"),
    )
    metrics = [
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        expr("hll_sketch_estimate(hll_union_agg(processes)) AS n_processes"),
        expr("hll_sketch_estimate(hll_union_agg(holders)) AS n_holders"),
    ]
    grains = {"release": RELEASE_KEY, "state": ("uf",), "all": ()}
    return union_all(
        release_sketches.groupBy(*keys).agg(lit(grain).alias("grain"), *metrics)
        for grain, keys in grains.items()
    ).select("grain", *RELEASE_KEY, "n_rows", "n_processes", "n_holders")
