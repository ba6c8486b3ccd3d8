"""Connected components of a graph with node ids of type long."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookup import join_lookup
from tillbook.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the two-column ``edges``.

    A component's root is its smallest node. In each iteration, a node's smallest neighbour becomes
    its parent. The edge to the parent is redirected to the grandparent, and every other edge to the
    parents of its endpoints. The edge count never grows, path lengths halve, and the loop converges
    when each component is a star.
    """
    high, low = F.col("high"), F.col("low")
    edge_checkpointer = IterationCheckpointer()
    parent_checkpointer = IterationCheckpointer()
    edges = _normalize_edges(
        edges.toDF("one", "other").withColumn("moved", F.lit(True))
    )
    while True:
        edges, moved_count = edge_checkpointer.materialize(edges, F.col("moved"))
        if not moved_count:
            return edges.select(high.alias("node"), low.alias("root"))
        min_neighbours = edges.groupBy("high").agg(F.min(low).alias("parent"))
        parents, _ = parent_checkpointer.materialize(min_neighbours)
        with_parents = join_lookup(edges, parents, "high", "low")
        with_parents = join_lookup(
            with_parents, parents.toDF("low", "above"), "low", "high", "left"
        )
        is_parent_edge = low == F.col("parent")
        edges = _normalize_edges(
            with_parents.select(
                F.when(is_parent_edge, high).otherwise(F.col("parent")).alias("one"),
                F.coalesce("above", low).alias("other"),
                (~is_parent_edge | F.isnotnull("above")).alias("moved"),
            )
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("one", "other").alias("high"), F.least("one", "other").alias(
        "low"
    )
    return (
        edges.filter("one != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
