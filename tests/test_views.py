import pytest

from tests.support.compare import collect_multiset, collect_tuples
from tillbook import Dataset
from tillbook.reports.catalog import run_category_ancestors
from tillbook.schema import STORED_TABLES
from tillbook.sources.spanish import create_spanish_views, from_spanish, to_spanish


@pytest.mark.parametrize("table", STORED_TABLES, ids=lambda table: table.name)
def test_spanish_translation_round_trip_is_lossless(spark, awkward_dir, table):
    df = Dataset.open(spark, awkward_dir)[table.name]
    round_tripped = from_spanish(table, to_spanish(table, df))
    assert round_tripped.dtypes == df.dtypes and collect_multiset(
        round_tripped
    ) == collect_multiset(df)


def test_spanish_views_translate_names_and_values(spark, example_dir):
    create_spanish_views(Dataset.open(spark, example_dir))
    inbound = spark.sql(
        "SELECT sum(cantidad) FROM inventario_movimientos WHERE tipo = 'entrada'"
    )
    assert collect_tuples(inbound) == [(13,)]


def test_recursive_cte_over_views_matches_category_ancestors(spark, example_dir):
    Dataset.open(spark, example_dir).create_views()
    pairs = spark.sql("""
        WITH RECURSIVE above (id, ancestor_id) AS (
            SELECT id, id FROM categories
            UNION ALL
            SELECT above.id, parent_id FROM above JOIN categories c ON c.id = ancestor_id
        )
        SELECT * FROM above WHERE ancestor_id IS NOT NULL
        """)
    expected = run_category_ancestors(spark, example_dir)
    assert collect_multiset(pairs) == collect_multiset(
        expected, "category_id", "ancestor_id"
    )
