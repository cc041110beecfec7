"""Phase transition probabilities and Markov chain forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from orebook.plans.history.releases import (
    get_entries_with_neighbours,
    build_release_calendar,
)
from orebook.runtime import materialize


def phase_transitions(history: DataFrame) -> DataFrame:
    """Compute release-to-release phase transition frequencies, including self-transitions."""
    return _transition_probabilities(_phase_counts(history))


def phase_outlook(history: DataFrame, n_releases: int = 12) -> DataFrame:
    """Forecast process counts per state and phase for the next `n_releases` with a Markov chain.

    The chain starts from each state's latest release and uses the probabilities from
    `phase_transitions`. A phase with no observed transitions is absorbing. Earlier steps are
    carried forward in the same DataFrame, so the plan is a single chain of joins that needs no
    further shuffles after repartitioning by state.
    """
    counts = materialize(_phase_counts(history))
    transition_matrix = materialize(_build_transition_matrix(counts))
    expected_counts = (
        counts.filter("is_latest")
        .selectExpr("uf", "0 AS step_no", "from_fase AS fase", "double(n) AS amount")
        .repartition("uf")
    )
    for step in range(n_releases):
        expected_counts = (
            expected_counts.join(transition_matrix, "fase")
            .filter(f"steps = 0 OR step_no = {step}")
            .groupBy("uf", expr("step_no + steps AS step_no"), expr("to_fase AS fase"))
            .agg(expr("sum(amount * share) AS amount"))
        )
    forecast = expected_counts.filter("step_no > 0 AND amount > 0")
    return forecast.withColumnRenamed("amount", "expected_processes")


def _build_transition_matrix(counts: DataFrame) -> DataFrame:
    """Build one-step transitions, plus zero-step identity rows that preserve earlier steps."""
    phases = counts.select("from_fase").distinct()
    transitions = phases.join(
        _transition_probabilities(counts), "from_fase", "left"
    ).selectExpr(
        "from_fase", "1", "coalesce(to_fase, from_fase)", "coalesce(step_share, 1D)"
    )
    identity_rows = phases.selectExpr("from_fase", "0", "from_fase AS to_fase", "1D")
    return transitions.union(identity_rows).toDF("fase", "steps", "to_fase", "share")


def _phase_counts(history: DataFrame) -> DataFrame:
    """Count entries with a non-null phase by state, phase and phase in the next release."""
    return (
        get_entries_with_neighbours(history, build_release_calendar(history), ["fase"])
        .filter("fase IS NOT NULL")
        .selectExpr(
            "uf",
            "next_at IS NULL AS is_latest",
            "fase AS from_fase",
            "after.fase AS to_fase",
        )
        .groupBy("uf", "is_latest", "from_fase", "to_fase")
        .agg(count("*").alias("n"))
    )


def _transition_probabilities(counts: DataFrame) -> DataFrame:
    total_transitions = F.sum("n_steps").over(Window.partitionBy("from_fase"))
    return (
        counts.filter("to_fase IS NOT NULL")
        .groupBy("from_fase", "to_fase")
        .agg(F.sum("n").alias("n_steps"))
        .withColumn("step_share", col("n_steps") / total_transitions)
    )
