"""Graph analysis of holders linked by shared processes or by transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from orebook.operators.graphs import connected_components, shortest_hops
from orebook.operators.joins import lookup_join
from orebook.operators.missing import drop_incomplete
from orebook.plans.holders.names import is_holder_name
from orebook.register import PROCESS_KEY
from orebook.runtime import materialize


def holder_groups(records: DataFrame) -> DataFrame:
    """Group holders that are connected, directly or transitively, by shared processes.

    Each holder of a process is linked only to the holder whose name sorts first. This connects
    them all with one edge per holder instead of one per pair.
    """
    valid_records = drop_incomplete(records, PROCESS_KEY).filter(is_holder_name())
    holdings = materialize(valid_records.select(*PROCESS_KEY, "nome").distinct())
    representatives = holdings.groupBy(*PROCESS_KEY).agg(F.min("nome").alias("lead"))
    edges = lookup_join(holdings, representatives, PROCESS_KEY).selectExpr(
        "nome AS src", "lead AS dst"
    )
    members = connected_components(edges).toDF("nome", "component")
    process_counts = representatives.groupBy(col("lead").alias("nome")).count()
    groups = (
        members.join(process_counts, "nome", "left")
        .groupBy("component")
        .agg(
            F.min("nome").alias("group_nome"),
            count("*").alias("n_holders"),
            F.sum("count").alias("n_processes"),
        )
    )
    return lookup_join(members, materialize(groups), ["component"]).drop("component")


def transfer_reach(transfers: DataFrame) -> DataFrame:
    """Find shortest paths from the holder with the most outgoing transfers to those downstream."""
    edges = materialize(
        transfers.groupBy("from_nome", "to_nome").count().toDF("src", "dst", "n")
    )
    outgoing_counts = edges.groupBy("src").agg(F.sum("n").alias("n"))
    source = outgoing_counts.orderBy(desc("n"), "src").limit(1).select("src")
    return shortest_hops(edges, source).selectExpr(
        "node AS nome", "hops", "via AS via_nome"
    )
