"""Process metrics by state, phase, substance, year and event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from orebook.functions.aggregates import most_frequent, sum_or_zero
from orebook.functions.numbers import zero_if_missing
from orebook.operators.joins import lookup_join
from orebook.operators.missing import drop_incomplete, nan_to_null
from orebook.operators.quantiles import exact_median
from orebook.register import PROCESS_KEY, PROCESSOS


def process_totals() -> list[Column]:
    """Return aggregate expressions for process count and total area over `processos` rows."""
    return [count("*").alias("n_processes"), sum_or_zero("area_ha").alias("area_ha")]


def rollup_totals() -> list[Column]:
    """Return aggregate expressions that roll up `process_totals` results to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("n_processes", "area_ha")]


def collect_states_and_phases(fases: DataFrame) -> DataFrame:
    """Collect distinct states and phases per process into sorted `estados` and `fases` arrays."""
    return (
        drop_incomplete(fases, PROCESS_KEY)
        .groupBy(*PROCESS_KEY)
        .agg(
            sort_array(collect_set("estado")).alias("estados"),
            sort_array(collect_set("fase")).alias("fases"),
        )
    )


def dashboard_table(processos: DataFrame, fases: DataFrame) -> DataFrame:
    """Enrich each process row with its pipe-delimited states and phases and their counts."""
    filled = processos.withColumn("area_ha", zero_if_missing("area_ha"))
    return lookup_join(
        filled, collect_states_and_phases(fases), PROCESS_KEY, "left"
    ).selectExpr(
        *PROCESSOS.column_names,
        "IF(size(estados) > 0, array_join(estados, '|'), NULL) AS estados",
        "IF(size(fases) > 0, array_join(fases, '|'), NULL) AS fases",
        "coalesce(array_size(estados), 0L) AS n_states",
        "coalesce(array_size(fases), 0L) AS n_phases",
    )


def state_phase_totals(processos: DataFrame, fases: DataFrame) -> DataFrame:
    """Compute process count and total area per state and phase, with subtotals.

    A plain cube would double-count processes with multiple states or phases in its subtotals.
    Grouping sets only determine group membership here, and the metrics are joined afterwards.
    """
    key = list(PROCESS_KEY)
    grouping_sets = [["estado", "fase"], ["estado"], ["fase"], []]
    grain = expr(
        "element_at(array('both', 'state', 'phase', 'all'), int(grouping_id()) + 1)"
    )
    memberships = (
        drop_incomplete(fases, [*key, "estado", "fase"])
        .groupingSets(
            [key + dimensions for dimensions in grouping_sets], *key, "estado", "fase"
        )
        .agg(grain.alias("grain"))
    )
    totals = processos.groupBy(*key).agg(*process_totals())
    return (
        memberships.join(totals, key)
        .groupBy("grain", "estado", "fase")
        .agg(*rollup_totals())
    )


def substance_use_totals(processos: DataFrame) -> DataFrame:
    """Compute process and holder counts, total area and exact median area per substance and use."""
    # A struct join key makes the join null-safe for substance and use.
    keyed = nan_to_null(processos).withColumn("cell", struct("subs", "uso"))
    n_holders = count_distinct("nome").alias("n_holders")
    totals = keyed.groupBy("cell").agg(*process_totals(), n_holders)
    return totals.join(
        exact_median(keyed, ["cell"], "area_ha"), "cell", "left"
    ).selectExpr(
        "cell.*",
        "n_processes",
        "n_holders",
        "area_ha",
        "median AS median_ha",
        "n_processes / sum(n_processes) OVER (PARTITION BY cell.subs) AS use_share",
    )


def yearly_filings(processos: DataFrame) -> DataFrame:
    """Count new processes per substance and year, with year-over-year change and running totals."""
    window = Window.partitionBy("subs").orderBy(col("ano").cast("int"))
    prior_year_count = coalesce(
        F.sum("n_processes").over(window.rangeBetween(-1, -1)), lit(0)
    )
    return (
        processos.filter(isnotnull("subs") & col("ano").rlike(r"\A[0-9]{4}\z"))
        .groupBy("subs", "ano")
        .agg(*process_totals())
        .withColumns(
            {
                "yearly_change": col("n_processes") - prior_year_count,
                "running_processes": F.sum("n_processes").over(window),
                "running_ha": F.sum("area_ha").over(window),
            }
        )
    )


def state_overlaps(fases: DataFrame, states: Sequence[str]) -> DataFrame:
    """Compute the shared process count and Jaccard similarity for each pair of states.

    Processes are pre-aggregated by their set of states, so pairs are generated from only a few
    sets. Self-pairs provide each state's total.
    """
    pairs = (
        collect_states_and_phases(fases.filter(col("estado").isin(*states)))
        .groupBy("estados")
        .count()
        .selectExpr("count", "estados", "posexplode(estados) AS (index, estado_a)")
        .withColumn(
            "estado_b", expr("explode(slice(estados, index + 1, size(estados)))")
        )
        .groupBy("estado_a", "estado_b")
        .agg(F.sum("count").alias("n_processes"))
    )
    total_a, total_b = (
        f"max(n_processes) OVER (PARTITION BY estado_{side})" for side in "ab"
    )
    jaccard = expr(f"n_processes / ({total_a} + {total_b} - n_processes)")
    return pairs.withColumn("overlap_share", jaccard).filter("estado_a < estado_b")


def event_code_dictionary(processos: DataFrame) -> DataFrame:
    """Return each event code's most frequent description, description count and process count."""
    return (
        processos.filter("cod_ult IS NOT NULL")
        .groupBy("cod_ult", "desc_ult")
        .count()
        .groupBy("cod_ult")
        .agg(
            most_frequent("desc_ult", "count").alias("desc_ult"),
            count("desc_ult").alias("n_wordings"),
            F.sum("count").alias("n_processes"),
        )
    )
