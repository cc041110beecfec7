"""Resampling of corpus sources to target weights using pivotal dependent rounding.

A source's target determines the sampling rate of its documents, e.g. 1.4 copies each. Rounding
each 0.4 independently would miss the target by about the square root of the source's size. Pivotal
rounding (Deville and Tillé, 1998; Srinivasan, 2001) instead transfers fractional mass between
two documents, so that one gets an integer count while their total word count is preserved.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from orebook.llm.frames import (
    WORD,
    attach_lookup_column,
    document_key,
    hint_shuffle_hash,
    store,
    text_or_empty,
    unique_column_name,
)
from orebook.operators.joins import lookup_join

# Approximate number of sampling units per node of the reduction tree.
FAN_IN = 1_000


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    sample_fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    `weights` has the columns `source_col` and `weight`. A budget of `sample_fraction` times the
    total word count is allocated to sources by weight. Each source is capped at `max_repeats`
    times its own word count, and the excess is redistributed to the others. A source's sampled
    word count differs from its `target` by at most half of one document.

    The result has one row per `unit`, a struct of `document` key and `source`, with its `size` in
    words, `n_rows`, `source_size`, `target` and `copies`. Duplicate rows form one unit, and each is
    sampled `copies` times. Null is treated as a regular source. Documents without words and
    sources without a positive weight get no copies. The plan is deterministic for a given `seed`.
    """
    if sample_fraction < 0 or max_repeats < 0 or fan_in < 2:
        raise ValueError(
            "share and max_repeats must not be negative, and fan_in must exceed 1"
        )
    word_count = regexp_count(text_or_empty(text_col), lit(WORD)).cast("long")
    units = store(
        docs.groupBy(
            _sampling_unit_key(id_col, text_col, source_col).alias("unit"),
            word_count.alias("size"),
        )
        .agg(count("*").alias("n_rows"))
        .withColumn("source", struct("unit.source"))
    )
    sources = units.groupBy("source").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size"),
        ceil(count("*") / fan_in).alias("n_leaves"),
    )
    weights = weights.groupBy(
        struct(col(source_col).alias("source")).alias("source")
    ).agg(F.sum("weight").cast("double").alias("weight"))
    sources = store(
        _with_targets(
            sources.join(weights, "source", "left"), sample_fraction, max_repeats
        )
    )

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    fractions = lookup_join(units, sources, ["source"]).withColumns(
        {
            "copies": floor(rate),
            "mass": (rate - floor(rate)) * col("size") * col("n_rows"),
            "node": pmod(xxhash64("unit", lit(seed)), "n_leaves"),
        }
    )
    n_leaves = sources.agg(F.max("n_leaves")).first()[0] or 1
    rounded = _tree_round_fractions(fractions, n_leaves, fan_in, seed)
    return rounded.select("unit", "size", "n_rows", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    sample_fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `plan_mix` specifies."""
    plan = plan_mix(
        docs, weights, sample_fraction, max_repeats, seed, id_col, text_col, source_col
    )
    copies_col = unique_column_name(docs, "copies")
    unit_key = _sampling_unit_key(id_col, text_col, source_col)
    with_copies = attach_lookup_column(
        docs, unit_key, hint_shuffle_hash(plan), "unit", "copies", copies_col
    )
    exploded_copies = explode(array_repeat(lit(True), col(copies_col).cast("int")))
    return with_copies.withColumn(copies_col, exploded_copies).drop(copies_col)


def _sampling_unit_key(id_col: str, text_col: str, source_col: str) -> Column:
    doc_key = document_key(id_col, text_col)
    return struct(doc_key.alias("document"), col(source_col).alias("source"))


def _with_targets(
    sources: DataFrame, sample_fraction: float, max_repeats: int
) -> DataFrame:
    """Add each source's `target` word count using water-filling.

    Sources reach their caps in ascending order of cap / weight. For each source, assuming that all
    preceding sources are capped gives a candidate number of words per unit weight for the rest.
    The largest candidate is the true value.

    The unpartitioned windows process one row per source, never one per document.
    """
    weight = when(nanvl("weight", lit(0.0)) > 0, col("weight"))
    cap = when(weight.isNotNull(), col("source_size") * float(max_repeats)).otherwise(
        0.0
    )
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(cap / weight, "source")
    capped_words = F.sum(cap).over(cap_window) - cap
    uncapped_weight = F.sum(weight).over(
        Window.orderBy(desc(cap / weight), desc("source"))
    )
    words_per_weight = (
        sample_fraction * F.sum("source_size").over(global_window) - capped_words
    ) / uncapped_weight
    target = least(cap, weight * F.max("level").over(global_window))
    return (
        sources.withColumn("level", words_per_weight)
        .withColumn("target", target)
        .drop("level", "weight")
    )


def _tree_round_fractions(
    fractions: DataFrame, n_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Round each unit's fractional `mass`, in words, to zero or one additional `copies`.

    Each tree node rounds all but at most one of its units and passes that one to its parent. The
    unit remaining at a source's root is rounded to the nearest integer.
    """
    resolved_dfs, level = [], 0
    while True:
        draw = shiftrightunsigned(xxhash64("unit", lit(seed), lit(level)), 11) / 2**53
        with_draws = fractions.withColumn("draw", draw)
        nodes = with_draws.groupBy("source", "node")
        rounded = store(
            nodes.applyInArrow(
                _round_node_fractions, with_draws.schema.toNullable()
            ).drop("draw")
        )
        resolved_dfs.append(rounded.filter("mass = 0"))
        fractions = rounded.filter("mass > 0").withColumn(
            "node", expr(f"node div {fan_in}")
        )
        if fan_in**level >= n_leaves:
            break
        level += 1
    rounded_copies = expr("copies + int(2 * mass >= size * n_rows)")
    return reduce(
        DataFrame.unionByName,
        resolved_dfs,
        fractions.withColumn("copies", rounded_copies),
    )


def _round_node_fractions(units: pa.Table) -> pa.Table:
    """Apply pivotal rounding within one tree node until at most one unit has fractional mass.

    Units are processed largest first, so the remaining unit tends to be small.
    """
    units = units.sort_by([("size", "descending"), ("draw", "ascending")])
    capacity = (units["size"].to_numpy() * units["n_rows"].to_numpy()).tolist()
    mass, copies, draws = (
        units[name].to_pylist() for name in ("mass", "copies", "draw")
    )
    fractional_indices = (index for index in range(len(units)) if mass[index] > 0)
    pivot = next(fractional_indices, None)
    for other in fractional_indices:
        total = mass[pivot] + mass[other]
        min_mass = max(0.0, total - capacity[other])
        max_mass = min(capacity[pivot], total)
        # This probability preserves the expected mass of both units.
        pivot_gains = draws[other] * (max_mass - min_mass) < mass[pivot] - min_mass
        receiver, donor = (pivot, other) if pivot_gains else (other, pivot)
        if total >= capacity[receiver]:
            copies[receiver] += 1
            mass[receiver], mass[donor], pivot = 0.0, total - capacity[receiver], donor
        else:
            mass[receiver], mass[donor], pivot = total, 0.0, receiver
    updated_cols = {
        "mass": pa.array(mass, pa.float64()),
        "copies": pa.array(copies, pa.int64()),
    }
    return pa.table(
        {name: updated_cols.get(name, units[name]) for name in units.column_names}
    )
