import pytest

from tests.support.compare import collect_multiset
from tillbook.operators.hierarchy import find_unreachable_nodes, rooted_nodes


def make_chain(spark, length: int, first_parent_expr: str):
    """Build a chain of nodes 1 to ``length``, each a child of the previous node."""
    parent_expr = f"if(id = 1, {first_parent_expr}, id - 1) AS parent_id"
    return spark.range(1, length + 1).selectExpr("id", parent_expr)


@pytest.mark.parametrize("depth", [1, 4, 5, 6, 25, 26, 1_500])
def test_rooted_nodes_reaches_every_level(spark, depth):
    actual_df = rooted_nodes(make_chain(spark, depth, "NULL"))
    assert collect_multiset(actual_df, "id", "level", "root_id") == collect_multiset(
        (n, n, 1) for n in range(1, depth + 1)
    )


@pytest.mark.parametrize("depth", [5, 30])
def test_long_orphaned_branch_is_not_reported_as_cycle(spark, depth):
    expected = [
        (1, "dangling", -7),
        *((n, "below_dangling", -7) for n in range(2, depth + 1)),
    ]
    assert collect_multiset(
        find_unreachable_nodes(make_chain(spark, depth, "-7"))
    ) == collect_multiset(expected)


def test_long_cycle_is_distinguished_from_its_descendants(spark):
    nodes_df = make_chain(spark, 200, "130").union(spark.sql("SELECT -1L, 200L"))
    expected = [(n, "cycle" if n <= 130 else "below_cycle", 1) for n in range(1, 201)]
    assert collect_multiset(find_unreachable_nodes(nodes_df)) == collect_multiset(
        [*expected, (-1, "below_cycle", 1)]
    )
