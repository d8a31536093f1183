"""Connected components for graphs of any size, using only DataFrame operations.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). Neighbours are aggregated to a minimum, never collected into lists. Both sides of every join are materialized,
so adaptive query execution can split the skewed partition of a high-degree node.

Intermediate results are written to tables instead of checkpoints. A checkpoint inherits its plan's size estimate, and
a join multiplies the estimates of its inputs, so the digit count would double at every step and exhaust the heap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.llm.frames import checkpoint_and_release, working_tables

_EDGES_PER_PARTITION = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component) for each non-root node, where `component` is the root: the smallest reachable node.

    `input_edges` has two non-null columns of the same orderable type. Direction, duplicates and self-loops are ignored.
    """
    endpoints = input_edges.toDF("one", "other").filter("one != other")
    with working_tables(input_edges.sparkSession, "components") as materialize:
        edges = materialize(
            endpoints.selectExpr(
                "greatest(one, other) AS high", "least(one, other) AS low"
            )
        )
        # The edge count never grows, so the initial count determines the partition count for every step.
        num_partitions = max(
            edges.count() // _EDGES_PER_PARTITION,
            input_edges.sparkSession.sparkContext.defaultParallelism,
        )

        def coalesce_and_materialize(df: DataFrame) -> DataFrame:
            return materialize(df.coalesce(num_partitions))

        while True:
            nodes = coalesce_and_materialize(_nodes_with_parents(edges))
            if nodes.filter("NOT is_leaf").isEmpty():
                return checkpoint_and_release(
                    nodes.selectExpr("node", "parent AS component")
                )
            edges = coalesce_and_materialize(_large_star(edges, nodes))
            parents = coalesce_and_materialize(
                edges.groupBy("high").agg(F.expr("min(low) AS parent"))
            )
            edges = coalesce_and_materialize(
                _small_star(edges, parents).coalesce(num_partitions).distinct()
            )


def _nodes_with_parents(edges: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour. `parent` is the smallest; `is_leaf` means it is the only neighbour."""
    directed_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    nodes = directed_edges.groupBy("node").agg(
        F.expr("min(neighbour) AS parent"),
        F.expr("min(neighbour) = max(neighbour) AS is_leaf"),
    )
    return nodes.filter("parent < node")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its parent."""
    joined = edges.join(
        nodes.selectExpr("node AS low", "parent").hint("merge"), "low", "left"
    )
    return joined.selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them. May return duplicate edges."""
    non_parent_edges = edges.join(parents.hint("merge"), "high").filter("low != parent")
    return non_parent_edges.selectExpr("low AS high", "parent AS low").union(parents)
