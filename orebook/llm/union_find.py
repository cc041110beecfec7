"""Union-find over an edge table, using only DataFrame operations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from orebook.llm.frames import store
from orebook.runtime import empty_table


class UnionFind:
    """Disjoint sets of integer node ids. Each set's root is its smallest node.

    `pointers` maps every non-root `node` to its `root`. All joins are between materialized
    tables, so Spark knows when to broadcast and can split the skewed partition of a very large
    set at runtime. Nodes and edges are never collected to the driver.
    """

    def __init__(self, spark: SparkSession):
        self.pointers = empty_table(spark, "node bigint, root bigint")

    def find(
        self, df: DataFrame, node_col: str = "node", root_col: str = "root"
    ) -> DataFrame:
        """Add the root of each row's node as `root_col`."""
        pointers = self.pointers.toDF("_node", "_root")
        joined_df = df.join(pointers, col(node_col) == col("_node"), "left")
        return joined_df.withColumn(root_col, coalesce("_root", node_col)).drop(
            "_node", "_root"
        )

    def union(self, edges: DataFrame) -> None:
        """Merge the sets containing nodes `a` and `b` of each edge. `edges` is evaluated once.

        Each iteration attaches a root to its smallest adjacent root. Every set merges within two
        iterations, so the iteration count is logarithmic even for one long chain.
        """
        while True:
            root_edges = self.find(
                self.find(edges.select("a", "b"), "a", "a"), "b", "b"
            )
            edges = store(root_edges.filter("a != b"))
            if edges.isEmpty():
                return
            new_pointers = edges.groupBy(greatest("a", "b")).agg(F.min(least("a", "b")))
            self._flatten(store(self.pointers.union(new_pointers)))

    def _flatten(self, parents: DataFrame) -> None:
        """Compress paths by pointer jumping, three hops at a time, until all nodes point to roots."""
        while True:
            self.pointers = parents
            first_jump = self.find(parents, "root", "before")
            second_jump = store(self.find(first_jump, "before", "root"))
            self.pointers = parents = second_jump.drop("before")
            if second_jump.filter("root != before").isEmpty():
                return
