from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_multiset, collect_tuples
from tillbook.operators.fixpoint import fixpoint
from tillbook.sources.literal import create_literal_df

DIAMOND = [(1, 2), (1, 3), (2, 4), (3, 4)]


def make_traversal_step(spark, edges, visited=None):
    edges_df = create_literal_df(spark, edges, "node long, next long")

    def expand_frontier(frontier_df):
        if visited is not None:
            visited.extend(collect_tuples(frontier_df, "node"))
        return frontier_df.join(edges_df, "node").selectExpr(
            "next AS node", "node AS parent"
        )

    return expand_frontier


def test_matches_breadth_first_search_with_branches_cycles_and_nulls(
    spark, no_broadcasts
):
    rng = Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(200)]
    edges += [(0, 0), (0, None), (1, None), (0, 1), (1, 0)]
    depths, queue = {0: 0}, [0]
    for node in queue:
        for neighbour in {dst for src, dst in edges if src == node} - depths.keys():
            depths[neighbour] = depths[node] + 1
            queue.append(neighbour)

    visited = []
    result_df = fixpoint(
        create_literal_df(spark, [(0,), (0,)], "node long"),
        make_traversal_step(spark, edges, visited),
    )
    assert collect_multiset(result_df) == collect_multiset(depths.items())
    assert collect_multiset(visited) == collect_multiset((node,) for node in depths)


def test_deduplicating_by_key_keeps_first_path_to_each_node(spark):
    anchor_df = create_literal_df(spark, [(1, None)], "node long, parent long")
    result_df = fixpoint(
        anchor_df, make_traversal_step(spark, [*DIAMOND, (4, 1)]), key=["node"]
    )
    assert collect_multiset(result_df) == collect_multiset(
        [(1, None, 0), (2, 1, 1), (3, 1, 1), (4, 2, 2)]
    )


def test_keep_repeats_returns_every_path_and_raises_on_cycle(spark):
    anchor_df = create_literal_df(spark, [(1,)], "node long")
    paths_df = fixpoint(
        anchor_df, make_traversal_step(spark, DIAMOND), keep_repeats=True, max_depth=2
    )
    assert collect_multiset(paths_df) == collect_multiset(
        [(1, 0), (2, 1), (3, 1), (4, 2), (4, 2)]
    )
    with pytest.raises(RecursionError):
        fixpoint(
            anchor_df,
            make_traversal_step(spark, [(1, 1)]),
            keep_repeats=True,
            max_depth=2,
        )


def test_empty_anchor_returns_no_rows(spark):
    result_df = fixpoint(spark.range(3).filter(F.lit(False)), lambda df: df)
    assert result_df.columns == ["id", "depth"] and result_df.isEmpty()
