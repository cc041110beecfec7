"""Build the published `processos` and `fases` tables from clean claims."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orebook.functions.aggregates import first_non_null, sum_or_zero
from orebook.operators.columns import rename_columns
from orebook.operators.missing import drop_incomplete, na_tokens_to_null
from orebook.register import FASES, PROCESS_ATTRIBUTES, PROCESS_KEY, PROCESSOS

CLAIM_ORDER = ("uf", "rec_id")


def summarize_processes(
    clean: DataFrame, order: Sequence[str] = CLAIM_ORDER
) -> DataFrame:
    """Aggregate claims to one row per process, with its total area and attributes.

    Each attribute takes its first non-null value by `order`, so a row may combine several
    records. An area that is repeated in another phase or state is counted again.
    """
    claims = na_tokens_to_null(drop_incomplete(clean, PROCESS_KEY), PROCESS_ATTRIBUTES)
    attributes = [
        first_non_null(name, order).alias(name) for name in PROCESS_ATTRIBUTES
    ]
    return (
        claims.groupBy(*PROCESS_KEY)
        .agg(sum_or_zero("area_ha").alias("area_ha"), *attributes)
        .select(*PROCESSOS.column_names)
    )


def project_phases(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project each clean claim to the `fases` schema, plus any columns in `keep`.

    `mes` and `dia` come from the last event and `ano` from the process, so they do not form a date.
    """
    phases = rename_columns(clean, {"uf": "estado"}).select(*FASES.column_names, *keep)
    return na_tokens_to_null(phases, ["fase", "estado"])
