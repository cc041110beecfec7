"""Validate rows against table constraints and reject invalid ones before publishing."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, rtrim, struct, when

from orebook.operators.columns import union_all
from orebook.operators.constraints import TableSpec, apply_defaults, format_violations
from orebook.operators.dedup import keep_first
from orebook.operators.joins import lookup_join
from orebook.plans.claims.summary import (
    CLAIM_ORDER,
    project_phases,
    summarize_processes,
)
from orebook.register import FASES, PROCESSOS
from orebook.runtime import materialize, run_concurrently, scratch_scope
from orebook.sinks.database import DatabaseTarget
from orebook.sinks.rejects import RejectLog
from orebook.sinks.targets import Target, read_or_empty


class Screened(NamedTuple):
    """A table's candidate rows, each with a rejection `reason` that is null for valid rows."""

    spec: TableSpec
    rows: DataFrame

    @property
    def valid(self) -> DataFrame:
        return self.rows.filter("reason IS NULL").select(*self.spec.column_names)

    def stored(self) -> "Screened":
        """Materialize the rows so that publishing and reject logging do not recompute them."""
        return Screened(self.spec, materialize(self.rows))

    def without_padded_twins(self) -> "Screened":
        """Reject all but the lowest key among valid rows whose keys differ only in trailing spaces.

        SQL treats these keys as duplicates. Only the few keys with a padded variant are aggregated.
        """
        key = self.spec.primary_key
        raw_key = struct(*key)
        trimmed_key = struct(*(rtrim(c).alias(c) for c in key))
        df = self.rows.withColumn("sql_key", trimmed_key)
        valid_df = df.filter("reason IS NULL")
        padded_keys_df = materialize(
            valid_df.filter(raw_key != trimmed_key).select("sql_key")
        )
        matched_df = valid_df.join(padded_keys_df, "sql_key", "left_semi")
        min_keys_df = materialize(
            matched_df.groupBy("sql_key").agg(F.min(raw_key).alias("lowest"))
        )
        reason = coalesce("reason", when(raw_key != col("lowest"), "padded_key"))
        flagged_df = df.join(min_keys_df, "sql_key", "left").withColumn(
            "reason", reason
        )
        return Screened(self.spec, flagged_df.select(*self.rows.columns))

    def report_to(self, rejects: RejectLog) -> DataFrame:
        """Write the invalid rows to the reject log and return them."""
        return rejects.set_aside(self.spec.name, self.rows.filter("reason IS NOT NULL"))


def validate_rows(
    df: DataFrame, spec: TableSpec, order: Sequence[str] = ()
) -> Screened:
    """Check `rows` against a table's columns, giving reasons like `nome:null,uso:too_long`.

    Given an `order` that identifies rows, each valid row after the first of its primary key has
    the reason `repeated_key`.
    """
    validated_df = apply_defaults(df, spec).withColumn(
        "reason", format_violations(spec)
    )
    if order:
        first_df = keep_first(
            validated_df.filter("reason IS NULL"), spec.primary_key, order
        )
        duplicate_reason = when(isnull("is_first"), "repeated_key")
        validated_df = (
            validated_df.join(
                first_df.selectExpr(*order, "TRUE AS is_first"), list(order), "left"
            )
            .withColumn("reason", coalesce("reason", duplicate_reason))
            .select(*df.columns, "reason")
        )
    return Screened(spec, validated_df)


def validate_register(
    clean_df: DataFrame,
    order: Sequence[str] = CLAIM_ORDER,
    check_duplicates: bool = False,
) -> list[Screened]:
    """Build and validate `processos` and `fases` from clean claims whose source order is `order`.

    Cleaning already deduplicates claims by key. Set `check_duplicates` for claims from any other
    source. `clean_df` is read several times and should be materialized.
    """
    tie_break = order if check_duplicates else ()
    processos = validate_rows(summarize_processes(clean_df, order), PROCESSOS)
    fases = validate_rows(project_phases(clean_df, keep=tie_break), FASES, tie_break)
    if check_duplicates:
        return run_concurrently(clean_df.sparkSession, processos.stored, fases.stored)
    return [processos.stored(), fases]


def publish_valid_rows(
    parent: Screened, child: Screened, target: Target, rejects: RejectLog
) -> None:
    """Publish the valid rows of both tables in one commit and write the rest to the reject log.

    Both tables derive from the same claims, so a child row is orphaned (`no_parent`) if and only if
    its parent is rejected. The foreign key check therefore joins against the few rejected rows
    instead of the full parent table. A database that enforces the declared keys ignores trailing
    spaces, so keys that would collide there are also rejected.
    """
    join_key = parent.spec.primary_key
    rejected_keys_df = parent.report_to(rejects).selectExpr(
        *join_key, "'no_parent' AS loss"
    )
    joined_df = lookup_join(child.rows, rejected_keys_df, join_key, "left")
    child_df = joined_df.withColumn("reason", coalesce("reason", "loss")).drop("loss")
    child = Screened(child.spec, child_df)
    if isinstance(target, DatabaseTarget) and target.recreate:
        parent, child = parent.without_padded_twins(), child.without_padded_twins()
        parent.report_to(rejects)
    run_concurrently(
        rejects.spark,
        lambda: target.publish(
            {table.spec.name: table.valid for table in (parent, child)}
        ),
        lambda: child.report_to(rejects),
    )


def build_and_publish(
    clean_df: DataFrame,
    target: Target,
    rejects: RejectLog,
    order: Sequence[str] = CLAIM_ORDER,
) -> None:
    """Overwrite `processos` and `fases` with valid rows built from materialized clean claims."""
    with scratch_scope(clean_df.sparkSession):
        publish_valid_rows(*validate_register(clean_df, order), target, rejects)


def publish_strict(
    clean_df: DataFrame,
    target: Target,
    rejects: RejectLog,
    order: Sequence[str] = CLAIM_ORDER,
) -> DataFrame:
    """Overwrite both tables only if every row is valid; otherwise just log the invalid rows.

    Returns one row per table with `n_candidates`, `n_invalid`, whether the publish was `accepted`,
    and `n_published`, the row count now visible to readers.
    """
    spark = clean_df.sparkSession
    tables = validate_register(clean_df, order)
    accepted = union_all(table.report_to(rejects) for table in tables).isEmpty()
    if accepted:
        target.publish({table.spec.name: table.valid for table in tables})
    return union_all(
        df.agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("n_candidates"),
            count("reason").alias("n_invalid"),
            lit(accepted).alias("accepted"),
            lit(read_or_empty(spark, target, spec).count())
            .cast("bigint")
            .alias("n_published"),
        )
        for spec, df in tables
    )
