"""Upward traversal of ``(id, parent_id)`` hierarchies of any depth, tolerating cycles and orphans.

Each iteration self-joins the paths found so far, so path length grows geometrically: 25 levels
take two iterations and 15,000 take six, whereas a recursive query takes one per level.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import IterationCheckpointer

_GROWTH_PER_PASS = 5


@dataclass(frozen=True)
class PathAccumulator:
    """A path aggregate: ``own`` is a node's value; ``combine`` merges lower and upper segments."""

    own: Column
    combine: Callable[[Column, Column], Column]


def rooted_nodes(nodes: DataFrame, **accumulators: PathAccumulator) -> DataFrame:
    """Return the roots and their descendants, with ``level``, ``root_id`` and path aggregates."""
    paths, _ = _traverse_to_roots(nodes, accumulators)
    return (
        paths.filter(F.col("_next").isNull())
        .withColumnRenamed("_top", "root_id")
        .drop("_next")
    )


def ancestor_pairs(nodes: DataFrame) -> DataFrame:
    """Return the closure table ``(id, ancestor_id, distance, level, root_id)`` of the rooted nodes.

    Each node is also paired with itself, at distance 0.
    """
    paths = rooted_nodes(
        nodes.select("id", "parent_id"), chain=PathAccumulator(F.array("id"), F.concat)
    )
    return paths.select(
        "id", F.posexplode("chain").alias("distance", "ancestor_id"), "level", "root_id"
    )


def with_ancestors(nodes: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Return the nodes in the single-column ``node_ids`` and all their ancestors, rooted or not.

    Uses pointer jumping: each iteration selects the ancestors that the selected nodes point to,
    then doubles the distance of every pointer.
    """
    selected = node_ids.toDF("id").distinct().withColumn("is_chosen", F.lit(True))
    state = nodes.select("id", F.col("parent_id").alias("above")).join(
        selected, "id", "left"
    )
    checkpointer = IterationCheckpointer()
    has_new_nodes = True
    while has_new_nodes:
        reached = state.filter("is_chosen").selectExpr(
            "above AS id", "true AS is_reached"
        )
        next_hops = state.selectExpr("id AS above", "above AS further")
        state, has_new_nodes = checkpointer.materialize(
            state.join(reached.distinct(), "id", "left")
            .join(next_hops, "above", "left")
            .selectExpr(
                "id",
                "further AS above",
                "is_chosen OR is_reached AS is_chosen",
                "is_chosen IS NULL AND is_reached AS is_new",
            ),
            F.col("is_new"),
        )
    return nodes.join(state.filter("is_chosen"), "id", "left_semi")


def find_unreachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return ``(id, problem, cause_id)`` for each node that is unreachable from any root.

    For ``dangling`` and ``below_dangling``, ``cause_id`` is the missing parent. For ``cycle`` and
    ``below_cycle``, it is the lowest id in the cycle.
    """
    accumulators = {"lowest_id": PathAccumulator(F.col("id"), F.least)}
    paths, max_length = _traverse_to_roots(
        nodes.select("id", "parent_id"), accumulators
    )
    unrooted = paths.filter(F.col("_next").isNotNull())
    orphans = unrooted.filter(F.col("level") < max_length).select(
        "id",
        F.when(F.col("level") == 1, "dangling")
        .otherwise("below_dangling")
        .alias("problem"),
        F.col("_next").alias("cause_id"),
    )

    # Once the path length reaches the number of cyclic paths, their `_next` values are exactly the
    # cycle members, and each member's own path covers its entire cycle.
    cyclic_paths = unrooted.filter(F.col("level") == max_length)
    cyclic_count = cyclic_paths.count()
    checkpointer = IterationCheckpointer()
    while max_length < cyclic_count:
        cyclic_paths, _ = checkpointer.materialize(
            _extend_paths(cyclic_paths, accumulators)
        )
        max_length *= _GROWTH_PER_PASS
    cycle_members = cyclic_paths.select(
        F.col("_next").alias("id"), F.lit("cycle").alias("problem")
    ).distinct()
    causes = cyclic_paths.select(
        F.col("id").alias("_next"), F.col("lowest_id").alias("cause_id")
    )
    cycle_problems = cyclic_paths.join(causes, "_next").join(
        cycle_members, "id", "left"
    )
    return orphans.unionByName(
        cycle_problems.select(*orphans.columns).fillna({"problem": "below_cycle"})
    )


def _traverse_to_roots(
    nodes: DataFrame, accumulators: dict[str, PathAccumulator]
) -> tuple[DataFrame, int]:
    """Extend a path upward from every node until only cyclic paths can still grow.

    A path covers ``level`` nodes, at most ``max_length``, and ends at ``_top``, whose parent is
    ``_next``. Levels are contiguous, so if no path ends at ``max_length - 1``, no acyclic path is
    longer than that.
    """
    initial_cols = {
        "level": F.lit(1).cast("long"),
        "_top": F.col("id"),
        "_next": F.col("parent_id"),
    }
    paths = nodes.withColumns(
        initial_cols | {name: acc.own for name, acc in accumulators.items()}
    )
    max_length = 1
    checkpointer = IterationCheckpointer()
    may_go_deeper = True
    while may_go_deeper:
        max_length *= _GROWTH_PER_PASS
        is_one_below_max = F.col("level") == max_length - 1
        paths, may_go_deeper = checkpointer.materialize(
            _extend_paths(paths, accumulators), is_one_below_max
        )
    return paths, max_length


def _extend_paths(
    paths: DataFrame, accumulators: dict[str, PathAccumulator]
) -> DataFrame:
    """Extend each path by repeatedly joining it to the path that starts at its ``_next`` node."""
    segments = paths.select(
        F.col("id").alias("_next"),
        F.struct("level", "_top", "_next", *accumulators).alias("_upper"),
    )
    upper = F.col("_upper")
    merged_cols = {
        "level": F.col("level") + upper["level"],
        "_top": upper["_top"],
        "_next": upper["_next"],
        **{
            name: acc.combine(F.col(name), upper[name])
            for name, acc in accumulators.items()
        },
    }
    projection = [
        (
            F.when(upper.isNull(), F.col(name)).otherwise(merged_cols[name]).alias(name)
            if name in merged_cols
            else name
        )
        for name in paths.columns
    ]
    for _ in range(_GROWTH_PER_PASS - 1):
        paths = paths.join(segments, "_next", "left").select(*projection)
    return paths
