"""Queries on the holders named in `raw_claims`, `claim_history` and `db_processos`."""

from pyspark.sql import DataFrame, SparkSession

from orebook.operators.columns import union_all
from orebook.plans.history.changes import holder_transfers
from orebook.plans.holders import identities, names, networks
from orebook.sources.tables import read_table


def holder_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a holder name to the canonical spelling for its normalized key."""
    return names.holder_spellings(read_table(spark, data_dir, "raw_claims"))


def similar_holder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of published holder names that are likely misspellings of each other."""
    return names.similar_holder_names(read_table(spark, data_dir, "db_processos"))


def holder_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group holders that are connected, directly or transitively, by shared processes."""
    return networks.holder_groups(read_table(spark, data_dir, "raw_claims"))


def transfer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holders downstream of the holder with the most outgoing transfers."""
    return networks.transfer_reach(
        holder_transfers(read_table(spark, data_dir, "claim_history"))
    )


def resolve_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all current and historical names of the same company or person to one identity."""
    tables = (
        read_table(spark, data_dir, name) for name in ("raw_claims", "claim_history")
    )
    return identities.resolve_holders(union_all(tables))
