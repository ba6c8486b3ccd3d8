import json

from tests.support.compare import assert_matches_sql, collect_multiset, collect_tuples
from tests.support.shops import (
    utc_timestamp,
    append_file,
    make_records,
    make_example_shop,
    write_shop,
)
from tillbook import Dataset
from tillbook.operators.ledger import MAX_STOCK
from tillbook.plans import repair, sales
from tillbook.plans.intake import append_intake_batches
from tillbook.quality.audits import run_misbooked_sales
from tillbook.sql import load_query


def make_intake_row(seq: int, *values: object) -> dict:
    payload = dict(
        zip(("order_id", "product_id", "quantity", "unit_price"), map(str, values))
    )
    return {
        "seq": seq,
        "batch_id": seq,
        "target": "order_lines",
        "payload": json.dumps(payload),
    }


def test_sales_are_booked_or_quarantined_exactly_once(spark, tmp_path):
    intake_rows = [
        make_intake_row(1, 2, 1, 3, "1.50"),
        make_intake_row(2, 2, 1, 3, 1),
        make_intake_row(3, 6, 1, 2, 4),
        make_intake_row(4, 9, 1, 1, 1),
        make_intake_row(5, 1, 2, MAX_STOCK, "99999999.99"),
        make_intake_row(6, 1, 2, 1, 1),
        make_intake_row(7, 2, 2, "many", 1),
    ]
    shop_dir = write_shop(tmp_path, **make_example_shop(), intake_rows=intake_rows)
    rejections = dict(zip((2, 4, 5, 6, 7), "stock invalid total total invalid".split()))
    expected = [(1, "booked", 6, 4, 2, 24.5), (3, "booked", 7, 5, 0, 8)]
    expected += [(*row, None, None, None, None) for row in rejections.items()]
    assert collect_multiset(
        sales.book_offered_sales(spark, shop_dir, shop_dir)
    ) == collect_multiset(expected)
    append_file(shop_dir, "intake_rows", intake_rows)
    assert collect_multiset(
        sales.book_offered_sales(spark, shop_dir, shop_dir)
    ) == collect_multiset(expected)
    assert append_intake_batches(spark, shop_dir, shop_dir).isEmpty()

    shop = Dataset.open(spark, shop_dir)
    assert collect_multiset(shop["order_lines"].filter("id > 5")) == collect_multiset(
        [(6, 2, 1, 3, 1.5), (7, 6, 1, 2, 4)]
    )
    assert sorted(collect_tuples(shop["stock_movements"].filter("id > 3"))) == [
        (4, 1, "out", 3, "Venta - Pedido #2", 2, utc_timestamp("2024-02-01")),
        (5, 1, "out", 2, "Venta - Pedido #6", 6, utc_timestamp("2024-06-01")),
    ]
    assert collect_multiset(shop["products"], "id", "stock") == collect_multiset(
        [(1, 0), (2, 7), (3, 0), (4, 9)]
    )
    assert collect_multiset(
        shop[sales.QUARANTINE_TABLE], "seq", "outcome", "payload"
    ) == collect_multiset(
        (seq, outcome, intake_rows[seq - 1]["payload"])
        for seq, outcome in rejections.items()
    )


def test_ledger_repair_backfills_missing_sales_and_is_idempotent(spark, tmp_path):
    shop_dir = write_shop(tmp_path, **make_example_shop())
    assert sorted(
        collect_tuples(repair.repair_stock_ledger(spark, shop_dir, shop_dir))
    ) == [
        (4, 2, 2, "out", 1, 1, True),
        (5, 2, 3, "out", 1, 1, True),
        (6, 3, 4, "out", 1, 0, True),
        (7, 3, 5, "out", 3, 0, True),
        (8, 3, None, "in", 4, 0, True),
    ]
    shop = Dataset.open(spark, shop_dir)
    assert collect_multiset(shop["products"], "id", "stock") == collect_multiset(
        [(1, 6), (2, 1), (3, 0), (4, 9)]
    )
    assert_matches_sql(
        shop["stock_movements"].filter("id < 4"), shop_dir, "FROM stock_movements"
    )
    reasons = collect_multiset(shop["stock_movements"].filter("id > 3"), "reason")
    assert reasons == {
        (repair.SALE_CORRECTION_REASON,): 4,
        (repair.SHORTFALL_CORRECTION_REASON,): 1,
    }
    assert run_misbooked_sales(spark, shop_dir).isEmpty()
    assert repair.repair_stock_ledger(spark, shop_dir, shop_dir).isEmpty()


def test_correction_with_integer_overflow_skips_publish(spark, tmp_path, caplog):
    lines = make_records("id quantity", (1, MAX_STOCK), (2, MAX_STOCK))
    shop_dir = write_shop(tmp_path, **make_example_shop() | {"order_lines": lines})
    corrections = repair.repair_stock_ledger(spark, shop_dir, shop_dir)
    assert_matches_sql(
        corrections, shop_dir, load_query("plans", "repair_stock_ledger")
    )
    assert set(collect_tuples(corrections, "applied")) == {(False,)}
    assert Dataset.open(spark, shop_dir).version == 0
    report = spark.read.parquet(caplog.messages[-1].partition("see ")[2])
    assert collect_tuples(report, "product_id") == [(1,)]
