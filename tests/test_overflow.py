"""Jobs never widen column types: a sum that overflows its type is reported and rejected."""

import pytest

from tests.support.compare import assert_matches_sql, collect_multiset, collect_tuples
from tests.support.shops import make_records, make_example_shop, write_shop
from tillbook import Dataset
from tillbook.operators.constraints import ConstraintViolation
from tillbook.plans import end_to_end, load, orders, restore, seed, stock
from tillbook.schema import PRODUCTS, SALES_ORDERS, STOCK_MOVEMENTS
from tillbook.sql import load_query

LARGEST_INT = 2**31 - 1
HUGE_TOTAL = 200_000_000


@pytest.fixture(scope="module")
def outgrown_dir(tmp_path_factory) -> str:
    """Write a shop whose rows fit their types but whose sums overflow for one order and product."""
    deliveries = [(1, "in", LARGEST_INT), (2, "in", LARGEST_INT)]
    overflow_tables = {
        "order_lines": make_records(
            "id quantity unit_price", (1, 1_000, HUGE_TOTAL // 1_000)
        ),
        "stock_movements": make_records("id kind quantity", *deliveries),
        "movement_feed": make_records("seq kind quantity", *deliveries),
    }
    return write_shop(
        tmp_path_factory.mktemp("outgrown"), **make_example_shop() | overflow_tables
    )


def assert_unchanged(spark, input_dir: str, output_dir: str) -> Dataset:
    before = Dataset.open(spark, input_dir)
    after = Dataset.open(spark, output_dir)
    for table in (PRODUCTS, SALES_ORDERS, STOCK_MOVEMENTS):
        load.require_declared_schema(after, table)
        assert collect_multiset(after[table.name]) == collect_multiset(
            before[table.name]
        )
    return after


def test_end_to_end_reports_rejected_stages_and_continues(
    spark, outgrown_dir, output_dir
):
    metrics = end_to_end.run_end_to_end(spark, outgrown_dir, output_dir)
    assert_matches_sql(metrics, outgrown_dir, load_query("plans", "end_to_end"))
    assert collect_tuples(metrics.filter("stage IN ('totals', 'tests')"), "figure") == [
        (4,),
        (1,),
    ]
    shop = assert_unchanged(spark, outgrown_dir, output_dir)
    assert collect_tuples(shop[orders.TOTAL_OVERFLOW_TABLE]) == [(1, HUGE_TOTAL)]
    assert collect_tuples(shop[stock.STOCK_OVERFLOW_TABLE]) == [(1, 2 * LARGEST_INT)]


@pytest.mark.parametrize(
    ("job", "offender"),
    [
        (seed.rebuild_derived_tables, (1, HUGE_TOTAL)),
        (orders.recompute_order_totals, (1, HUGE_TOTAL)),
        (restore.restore_shop_as_of, (1, 2 * LARGEST_INT)),
    ],
)
def test_overflow_skips_publish_but_returns_exact_results(
    spark, outgrown_dir, output_dir, caplog, job, offender
):
    result = job(spark, outgrown_dir, output_dir)
    assert_matches_sql(result, outgrown_dir, load_query("plans", job.__name__))
    assert Dataset.open(spark, output_dir).version == 0
    assert collect_tuples(
        spark.read.parquet(caplog.messages[-1].partition("see ")[2])
    ) == [offender]


@pytest.mark.parametrize(
    ("job", "opening"),
    [
        (stock.reconcile_stock, 0),
        (stock.apply_stock_movements, 5),
        (stock.book_inbound_deliveries, 5),
    ],
)
def test_stock_overflow_is_reported_and_rejected(
    spark, outgrown_dir, output_dir, job, opening
):
    with pytest.raises(ConstraintViolation, match=stock.STOCK_OVERFLOW_TABLE):
        job(spark, outgrown_dir, output_dir, strict=True)
    shop = assert_unchanged(spark, outgrown_dir, output_dir)
    assert collect_tuples(shop[stock.STOCK_OVERFLOW_TABLE]) == [
        (1, opening + 2 * LARGEST_INT)
    ]
