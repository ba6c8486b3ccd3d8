"""Test that streams stay correct across library writes and micro-batches write only changed data."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from time import monotonic, sleep

import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_matches_sql,
    collect_multiset,
    collect_records,
    collect_tuples,
)
from tests.support.shops import (
    utc_timestamp,
    append_file,
    make_records,
    make_example_shop,
    write_shop,
)
from tillbook import Dataset
from tillbook.plans import load, publish
from tillbook.plans.orders import recompute_order_totals, update_orders
from tillbook.plans.stock import book_inbound_deliveries
from tillbook.schema import ORDER_LINES, PAYMENTS, SALES_ORDERS
from tillbook.sources.dataset import list_superseded_folders
from tillbook.sources.literal import create_literal_df
from tillbook.sql import load_query
from tillbook.streaming import feeds, orders, stock
from tillbook.streaming.runner import TriggerConfig

STREAMS = {
    "order_totals": orders.stream_order_totals,
    "monthly_revenue": orders.stream_monthly_revenue,
    "payment_matching": orders.stream_payment_matching,
}
NOW = utc_timestamp("2024-07-01")
FIVE = Decimal(5)


def append(spark, folder: str, table, *rows: tuple):
    draft = Dataset.open(spark, folder).draft(folder)
    draft.append(table.name, create_literal_df(spark, rows, table.schema))
    return draft


def test_streams_match_batch_result_after_each_write_type(spark, tmp_path):
    folder = write_shop(tmp_path / "shop", **make_example_shop())

    def run_streams_and_compare(*stream_names: str) -> None:
        shop = Dataset.open(spark, folder)
        tables = {
            name: collect_records(shop[name])
            for name in ("sales_orders", "order_lines", "payments")
        }
        snapshot_dir = write_shop(tmp_path / f"plain-{shop.version}", **tables)
        for name in stream_names or STREAMS:
            result_df = STREAMS[name](spark, folder, str(tmp_path / name))
            assert_matches_sql(result_df, snapshot_dir, load_query("streaming", name))

    run_streams_and_compare()

    append(spark, folder, ORDER_LINES, (6, 1, 1, 2, FIVE), (7, 7, 1, 1, FIVE)).publish()
    append(spark, folder, PAYMENTS, (2, 7, FIVE, "cash", "succeeded", NOW)).publish()
    append(spark, folder, ORDER_LINES, (99, 1, 1, 1_000, FIVE))
    append_file(folder, "order_lines", make_records("id order_id", (8, 2)))
    run_streams_and_compare()

    append(
        spark,
        folder,
        SALES_ORDERS,
        (7, 1, "paid", FIVE, NOW),
        (8, 1, "paid", FIVE, NOW),
    ).publish()
    run_streams_and_compare()

    recompute_order_totals(spark, folder, folder)
    draft = Dataset.open(spark, folder).draft(folder)
    update_orders(
        draft, spark.range(1, 2).withColumn("new_status", F.lit("cancelled")), NOW
    )
    draft.publish()
    run_streams_and_compare()

    def append_sale_files(order_id: int) -> None:
        sale = make_records("id order_id status", (order_id, order_id, "succeeded"))
        append_file(folder, "sales_orders", make_records("id", (order_id,)))
        append_file(folder, "order_lines", sale)
        append_file(folder, "payments", sale)

    append_sale_files(20)
    publish.write_clustered_tables(spark, folder, folder)
    append_sale_files(21)
    run_streams_and_compare()
    append_sale_files(22)
    append(spark, folder, ORDER_LINES, (23, 21, 1, 2, FIVE)).publish()
    run_streams_and_compare()
    lines_df = Dataset.open(spark, folder)["order_lines"]
    assert sorted(collect_tuples(lines_df, "id")) == [
        (n,) for n in [*range(1, 9), 20, 21, 22, 23]
    ]

    shop = Dataset.open(spark, folder)
    load.reload_tables(shop, {"customers": shop["customers"]}, folder)
    run_streams_and_compare("order_totals", "monthly_revenue")
    assert orders.stream_payment_matching(spark, folder).isEmpty()


def test_polling_stream_picks_up_published_append(spark, tmp_path, output_dir):
    folder = write_shop(tmp_path / "shop", **make_example_shop())

    def wait_for_batch(batch_id: int) -> None:
        deadline = monotonic() + 120
        while Dataset.published(spark, output_dir).notes.get("batch_id") != batch_id:
            assert monotonic() < deadline and not future.done()
            sleep(0.1)

    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(poll_interval="100 milliseconds")
        future = pool.submit(
            orders.stream_order_totals, spark, folder, output_dir, trigger
        )
        try:
            wait_for_batch(0)
            append(spark, folder, ORDER_LINES, (6, 1, 1, 2, FIVE)).publish()
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_tuples(future.result().filter("order_id = 1")) == [(1, 2, 50)]


def test_delivery_is_counted_once_whether_batch_or_stream_runs_first(
    spark, tmp_path, output_dir
):
    folder = write_shop(tmp_path / "shop", **make_example_shop())
    for seq in (1, 2):
        append_file(
            folder,
            "movement_feed",
            make_records("seq product_id kind quantity", (seq, 1, "in", 10)),
        )
        book_inbound_deliveries(spark, folder, folder)
        decisions_df = stock.stream_stock_levels(spark, folder, output_dir)
    assert collect_multiset(decisions_df) == collect_multiset(
        [(1, 1, True, 15), (2, 1, True, 25)]
    )


@pytest.mark.parametrize(
    ("stream", "table", "name", "arriving"),
    [
        (
            orders.stream_order_totals,
            orders.ORDER_TOTALS_TABLE,
            "order_lines",
            {"order_id": 9},
        ),
        (
            feeds.stream_shop_feeds,
            "sales_orders",
            "order_updates",
            {"seq": 7, "status": "paid"},
        ),
        (
            feeds.stream_shop_feeds,
            "products",
            "movement_feed",
            {"seq": 7, "kind": "in"},
        ),
    ],
)
def test_single_row_batch_rewrites_one_partition(
    spark, tmp_path, output_dir, stream, table, name, arriving
):
    records = make_records("id", *((n,) for n in range(6_000)))
    folder = write_shop(tmp_path / "shop", sales_orders=records, products=records)
    stream(spark, folder, output_dir)
    before = Dataset.open(spark, output_dir).tables

    append_file(folder, name, [arriving])
    stream(spark, folder, output_dir)
    after = Dataset.open(spark, output_dir).tables
    [replaced] = [
        f for tbl in before for f in before[tbl].folders if f not in after[tbl].folders
    ]
    assert replaced in before[table].folders and len(before[table].folders) >= 3
    superseded = tuple(list_superseded_folders(spark, output_dir))
    assert not any(path.startswith(superseded) for path in after[table].folders)
