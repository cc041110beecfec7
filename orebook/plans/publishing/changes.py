"""Diff newly summarized processes against the published table and upsert them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from orebook.functions.numbers import zero_if_missing
from orebook.functions.text import concat_matching_labels
from orebook.operators.joins import lookup_join
from orebook.operators.missing import drop_incomplete
from orebook.register import PROCESS_KEY, PROCESSOS
from orebook.runtime import materialize, scratch_scope
from orebook.sinks.targets import ParquetTarget, replace_table

AREA_TOLERANCE_HA = 0.001

_VALUE_COLUMNS = [name for name in PROCESSOS.column_names if name not in PROCESS_KEY]


def publish_diff(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the `insert`, `update` or `delete` that publishing `new_df` would apply per process.

    `old_df` may contain duplicate keys, so it is aggregated to each column's min and max per key.
    All old values match the new value if and only if both bounds do.
    """
    published_df = (
        drop_incomplete(old_df, PROCESS_KEY)
        .withColumn("area_ha", zero_if_missing("area_ha"))
        .groupBy(*PROCESS_KEY)
        .agg(
            count("*").alias("n_old"),
            struct(*map(_value_range, _VALUE_COLUMNS)).alias("old"),
        )
    )
    action = (
        when(isnull("old"), "insert")
        .when(isnull("is_new"), "delete")
        .when(isnotnull("changed"), "update")
    )
    return (
        new_df.withColumn("is_new", lit(True))
        .join(published_df, list(PROCESS_KEY), "full")
        .withColumn(
            "changed",
            concat_matching_labels({name: _differs(name) for name in _VALUE_COLUMNS}),
        )
        .withColumn("action", action)
        .filter("action IS NOT NULL")
        .selectExpr(
            *PROCESS_KEY,
            "action",
            "IF(action = 'update', changed, NULL) AS changed_columns",
            "coalesce(n_old, 0) AS n_old",
        )
    )


def _value_range(name: str) -> Column:
    has_null = bool_or(isnull(name))
    fields = (
        F.min(name).alias("low"),
        F.max(name).alias("high"),
        has_null.alias("has_null"),
    )
    return struct(*fields).alias(name)


def _differs(name: str) -> Column:
    """Check whether any old value summarized by `_value_range` differs from the new value."""
    new, old = col(name), col("old")[name]

    def differs_from(bound: Column) -> Column:
        unequal = ~new.eqNullSafe(bound)
        return (
            unequal & (F.abs(new - bound) > AREA_TOLERANCE_HA)
            if name == "area_ha"
            else unequal
        )

    return (
        differs_from(old.low)
        | differs_from(old.high)
        | (old.has_null & new.isNotNull())
    )


def merged_processes(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Upsert `new_df` into `old_df`, recording each row's merge outcome in `origin`."""
    new_df, old_df = (df.select(*PROCESSOS.column_names) for df in (new_df, old_df))
    old_keys_df = (
        old_df.select(*PROCESS_KEY).distinct().withColumn("origin", lit("replaced"))
    )
    upserts_df = new_df.join(old_keys_df, list(PROCESS_KEY), "left").fillna(
        {"origin": "inserted"}
    )
    unmatched_df = lookup_join(
        old_df, new_df.select(*PROCESS_KEY), PROCESS_KEY, "left_anti"
    )
    return upserts_df.unionByName(unmatched_df.withColumn("origin", lit("kept")))


def merge_processos(new_df: DataFrame, target: ParquetTarget) -> DataFrame:
    """Upsert into the published `processos` in one commit, keeping processes absent from `new_df`.

    Adds an `origin` column that records each row's outcome in the latest merge.
    """
    with scratch_scope(new_df.sparkSession):
        merged_df = merged_processes(materialize(new_df), target.read(PROCESSOS.name))
        return replace_table(merged_df, target, PROCESSOS.name)
