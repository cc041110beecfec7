"""Holder portfolio metrics by area, substance and state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from orebook.functions.aggregates import most_frequent
from orebook.functions.numbers import is_positive
from orebook.operators.dedup import top_per_group
from orebook.operators.joins import lookup_join
from orebook.operators.missing import drop_incomplete
from orebook.plans.dashboard.processes import process_totals, rollup_totals
from orebook.register import PROCESS_KEY


def holder_portfolios(processos: DataFrame, fases: DataFrame) -> DataFrame:
    """Return each holder's total area, main substance, and process, substance and state counts."""
    with_holder = processos.filter("nome IS NOT NULL")
    holder_totals = (
        with_holder.groupBy("nome", "subs")
        .agg(*process_totals())
        .groupBy("nome")
        .agg(
            *rollup_totals(),
            count("subs").alias("n_substances"),
            most_frequent("subs", "n_processes").alias("main_subs"),
        )
    )
    state_counts = (
        _expand_by_state(with_holder.select(*PROCESS_KEY, "nome"), fases)
        .groupBy("nome")
        .agg(count_distinct("estado").alias("n_states"))
    )
    return holder_totals.join(state_counts, "nome", "left").fillna({"n_states": 0})


def top_holders_by_state(
    processos: DataFrame, fases: DataFrame, states: Sequence[str], n: int = 10
) -> DataFrame:
    """Return the top `n` holders by area per state. A process counts fully in each of its states.

    Areas are rounded to two decimals for ranking, so summation order cannot affect ties.
    """
    with_holder = processos.filter("nome IS NOT NULL").select(
        *PROCESS_KEY, "nome", "area_ha"
    )
    totals = (
        _expand_by_state(with_holder, fases.filter(col("estado").isin(*states)))
        .groupBy("estado", "nome")
        .agg(*process_totals())
    )
    top_holders = top_per_group(
        totals, ["estado"], [F.round("area_ha", 2).desc(), "nome"], n
    )
    return top_holders.select("estado", "place", "nome", "n_processes", "area_ha")


def holder_concentration(processos: DataFrame) -> DataFrame:
    """Compute the top-1 and top-4 holder area shares and the Herfindahl index per substance."""
    holdings = (
        drop_incomplete(processos, ["subs", "nome"])
        .filter(is_positive("area_ha"))
        .groupBy("subs", "nome")
        .agg(F.sum("area_ha").alias("held"))
    )
    totals = holdings.groupBy("subs").agg(F.sum("held").alias("area_ha"))
    shares = lookup_join(holdings, totals, ["subs"]).withColumn(
        "share", expr("held / area_ha")
    )
    substance_metrics = shares.groupBy("subs").agg(
        count("*").alias("n_holders"),
        F.sum("held").alias("area_ha"),
        expr("least(sum(share * share), 1D) AS hhi"),
    )
    top_holder_areas = (
        top_per_group(holdings, ["subs"], [desc("held")], 4)
        .groupBy("subs")
        .agg(F.max("held").alias("top1"), F.sum("held").alias("top4"))
    )
    return substance_metrics.join(top_holder_areas, "subs").selectExpr(
        "subs",
        "n_holders",
        "area_ha",
        "top1 / area_ha AS top1_share",
        "least(top4 / area_ha, 1D) AS top4_share",
        "hhi",
    )


def _expand_by_state(processos: DataFrame, fases: DataFrame) -> DataFrame:
    """Expand each process row to one row per distinct `estado` of that process."""
    process_states = (
        fases.filter("estado IS NOT NULL").select(*PROCESS_KEY, "estado").distinct()
    )
    return lookup_join(processos, process_states, PROCESS_KEY)
