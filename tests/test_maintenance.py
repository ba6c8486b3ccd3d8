import pytest

from tests.support.compare import assert_matches_sql, collect_multiset, collect_tuples
from tests.support.shops import (
    utc_timestamp,
    append_file,
    make_records,
    make_example_shop,
    write_shop,
)
from tillbook import Dataset
from tillbook.plans import (
    accounts,
    catch_up,
    intake,
    orders,
    point_changes,
    purge,
    repair,
    sales,
    stock,
    storage,
)
from tillbook.quality.keys import dangling_references
from tillbook.schema import MOVEMENT_FEED
from tillbook.sources.literal import create_literal_df
from tillbook.sql import load_query

JOBS = [
    accounts.merge_duplicate_customers,
    catch_up.apply_changes_once,
    intake.register_offered_customers,
    point_changes.apply_point_changes,
    repair.repair_stock_ledger,
    sales.book_offered_sales,
    storage.bucketed_purchases,
    storage.write_bucketed_tables,
    orders.recompute_order_totals,
    orders.merge_order_updates,
    orders.audit_status_changes,
    stock.reconcile_stock,
    stock.apply_stock_movements,
    stock.book_inbound_deliveries,
    stock.book_missed_sales,
    purge.purge_inactive_products,
    purge.purge_customers_without_orders,
    purge.purge_cancelled_orders,
    purge.purge_empty_categories,
    purge.retire_sold_out_products,
]
MOVEMENT_COLUMNS = "seq product_id kind quantity"
UPDATES = make_records(
    "seq order_id status total",
    (1, 2, "paid", None),
    (2, 2, None, 25),
    (3, 2, "lost", 1),
    (4, 2, "shipped", -1),
    (5, 77, "paid", None),
    (6, 4, "shipped", None),
    (7, 4, "paid", None),
)


def write_example_shop(data_dir, **tables) -> str:
    return write_shop(data_dir, **make_example_shop() | tables)


def column(spark, data_dir: str, table_name: str, column_name: str) -> list:
    """Return a column's values from the current table version, ordered by id."""
    return [
        value
        for _, value in sorted(
            collect_tuples(Dataset.open(spark, data_dir)[table_name], "id", column_name)
        )
    ]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, any_dir, output_dir, job):
    assert_matches_sql(
        job(spark, any_dir, output_dir), any_dir, load_query("plans", job.__name__)
    )


def test_line_renumbering_matches_reference_sql(spark, any_dir):
    renumbered = orders.run_renumbered_lines(spark, any_dir)
    assert_matches_sql(renumbered, any_dir, load_query("plans", "renumbered_lines"))


def test_recompute_publishes_totals_and_is_idempotent(spark, tmp_path):
    stale_orders = [
        order | {"total": 99} for order in make_example_shop()["sales_orders"]
    ]
    data_dir = write_example_shop(tmp_path, sales_orders=stale_orders)
    orders.recompute_order_totals(spark, data_dir, data_dir)
    assert column(spark, data_dir, "sales_orders", "total") == [40, 20, 20, 0, 15, 0]
    assert (
        orders.recompute_order_totals(spark, data_dir, data_dir)
        .filter("changed")
        .isEmpty()
    )


@pytest.mark.parametrize("quantity", [-1, 2])
def test_out_of_range_totals_are_reported_but_not_published(spark, tmp_path, quantity):
    lines = make_records(
        "id order_id quantity unit_price", (1, 1, quantity, 50_000_000)
    )
    data_dir = write_example_shop(tmp_path, order_lines=lines)
    result = orders.recompute_order_totals(spark, data_dir, data_dir)
    assert collect_tuples(result.filter("order_id = 1"), "new_total") == [
        (quantity * 50_000_000,)
    ]
    assert Dataset.open(spark, data_dir).version == 0


def test_negative_totals_are_reported_even_if_unchanged(spark, tmp_path, caplog):
    lines = make_records(
        "id order_id quantity unit_price", (1, 1, -1, 5), (2, 2, -1, 7), (3, 3, 1, 9)
    )
    totals = make_records("id total", (1, -5), (2, 0), (3, 0))
    data_dir = write_example_shop(tmp_path, order_lines=lines, sales_orders=totals)
    result = orders.recompute_order_totals(spark, data_dir, data_dir)
    assert sorted(collect_tuples(result, "order_id", "changed")) == [
        (1, False),
        (2, True),
        (3, True),
    ]
    report = spark.read.parquet(caplog.messages[-1].partition("see ")[2])
    assert sorted(collect_tuples(report)) == [(1, -5), (2, -7)]
    assert Dataset.open(spark, data_dir).version == 0


def test_merge_quarantines_invalid_updates_and_is_idempotent(spark, tmp_path):
    data_dir = write_example_shop(tmp_path, order_updates=UPDATES * 2)
    for _ in range(2):
        orders.merge_order_updates(spark, data_dir, data_dir)
        shop = Dataset.open(spark, data_dir)
        assert collect_tuples(
            shop["sales_orders"].filter("id = 2"), "status", "total"
        ) == [("paid", 25)]
        assert sorted(
            collect_tuples(shop["order_updates_quarantine"], "seq", "broken_rules")
        ) == [(3, ["domain:status"]), (4, ["range:total"]), (5, ["reference:order_id"])]


@pytest.mark.parametrize(
    "first", [orders.merge_order_updates, orders.audit_status_changes]
)
def test_status_change_is_logged_once(spark, tmp_path, first):
    existing_audit_log = make_records("id order_id", (8, 1))
    data_dir = write_example_shop(
        tmp_path, order_updates=UPDATES, order_audit=existing_audit_log
    )
    for job in (first, orders.audit_status_changes):
        job(spark, data_dir, data_dir)
        audit_log = Dataset.open(spark, data_dir)["order_audit"]
        assert collect_multiset(audit_log, "id", "order_id") == collect_multiset(
            [(8, 1), (9, 2)]
        )


def test_reconcile_overwrites_stock_only_for_products_with_movements(
    spark, example_dir, output_dir
):
    result = stock.reconcile_stock(spark, example_dir, output_dir)
    assert set(collect_tuples(result, "applied")) == {(True,)}
    assert column(spark, output_dir, "products", "stock") == [6, 3, 0, 9]


def test_overdrawn_product_blocks_promotion_of_candidate_table(spark, tmp_path):
    ledger = make_records(
        "id product_id kind quantity", (1, 1, "in", 2), (2, 2, "out", 1)
    )
    data_dir = write_example_shop(tmp_path, stock_movements=ledger)
    stock.reconcile_stock(spark, data_dir, data_dir)
    assert column(spark, data_dir, "products", "stock") == [5, 7, 0, 9]
    assert column(spark, data_dir, stock.CANDIDATE_PRODUCTS_TABLE, "stock") == [
        2,
        -1,
        0,
        9,
    ]
    assert collect_tuples(
        Dataset.open(spark, data_dir)[stock.OVERDRAWN_PRODUCTS_TABLE], "product_id"
    ) == [(2,)]


def test_negative_running_balance_rejects_batch_despite_positive_net_change(
    spark, tmp_path
):
    feed = make_records(
        MOVEMENT_COLUMNS, (2, 1, "in", 10), (1, 1, "out", 6), (3, 2, "in", 1)
    )
    data_dir = write_example_shop(tmp_path, movement_feed=feed)
    stock.apply_stock_movements(spark, data_dir, data_dir)
    shop = Dataset.open(spark, data_dir)
    assert column(spark, data_dir, "products", "stock") == [5, 7, 0, 9]
    assert shop["stock_movements"].count() == 3
    assert collect_tuples(
        shop[stock.OVERDRAWN_PRODUCTS_TABLE], "product_id", "first_overdraw_seq"
    ) == [(1, 1)]


def test_ledger_and_stock_stay_in_sync_and_feed_rows_are_applied_once(spark, tmp_path):
    feed = make_records(
        MOVEMENT_COLUMNS,
        (1, 1, "in", 10),
        (2, 1, "out", 15),
        (3, 2, "in", 3),
        (4, 9, "in", 1),
    )
    data_dir = write_example_shop(tmp_path, movement_feed=feed)
    stock.book_inbound_deliveries(spark, data_dir, data_dir)
    assert column(spark, data_dir, "products", "stock") == [15, 10, 0, 9]

    append_file(data_dir, "movement_feed", feed)
    assert set(
        collect_tuples(
            stock.apply_stock_movements(spark, data_dir, data_dir), "applied"
        )
    ) == {(True,)}
    assert stock.book_inbound_deliveries(spark, data_dir, data_dir).isEmpty()
    assert column(spark, data_dir, "products", "stock") == [0, 10, 0, 9]
    assert column(spark, data_dir, "stock_movements", "quantity") == [
        10,
        4,
        3,
        10,
        3,
        15,
    ]
    quarantine = Dataset.open(spark, data_dir)[stock.QUARANTINE_TABLE]
    assert collect_tuples(quarantine, "seq", "broken_rules") == [
        (4, ["reference:product_id"])
    ]


def test_multiple_changes_publish_as_one_version(spark, example_dir, output_dir):
    now = utc_timestamp("2025-03-01")
    draft = Dataset.open(spark, example_dir).draft(output_dir)
    status_updates = create_literal_df(
        spark, [(2, "shipped"), (5, "shipped")], "id long, new_status string"
    )
    orders.update_orders(draft, status_updates, now)
    sale = create_literal_df(
        spark, [(1, 2, "out", 1, "sale", now)], MOVEMENT_FEED.schema
    )
    applied, _ = stock.record_movements(draft, sale)

    shop = draft.publish()
    assert applied and shop.version == 1
    assert collect_tuples(shop["order_audit"]) == [(1, 2, "pending", "shipped", now)]
    assert column(spark, output_dir, "products", "stock") == [5, 6, 0, 9]


def test_update_orders_rejects_invalid_status(spark, example_dir, output_dir):
    draft = Dataset.open(spark, example_dir).draft(output_dir)
    invalid_update = create_literal_df(
        spark, [(2, "lost")], "id long, new_status string"
    )
    with pytest.raises(Exception, match="not one of pending.*: lost"):
        orders.update_orders(draft, invalid_update, utc_timestamp("2025-03-01"))


def test_missed_sales_are_booked_only_with_sufficient_stock(
    spark, example_dir, output_dir
):
    new_movements = stock.book_missed_sales(spark, example_dir, output_dir)
    assert sorted(collect_tuples(new_movements, "id", "product_id", "order_id")) == [
        (4, 2, 2),
        (5, 2, 3),
    ]
    assert column(spark, output_dir, "products", "stock") == [5, 5, 0, 9]
    assert collect_multiset(
        Dataset.open(spark, output_dir)[stock.UNCOVERED_SALES_TABLE], "line_id"
    ) == collect_multiset([(4,), (5,)])


def test_purge_deletes_reported_rows_and_preserves_referential_integrity(
    spark, small_dir, output_dir
):
    deleted = purge.purge_cancelled_orders(spark, small_dir, output_dir).filter(
        "action = 'deleted'"
    )
    before = Dataset.open(spark, small_dir)
    after = Dataset.open(spark, output_dir)
    for (name,), deleted_count in collect_multiset(deleted, "table_name").items():
        assert after[name].count() == before[name].count() - deleted_count
    assert after["stock_movements"].count() == before["stock_movements"].count()
    assert collect_multiset(dangling_references(after)) <= collect_multiset(
        dangling_references(before)
    )


def test_retire_sold_out_products_is_idempotent(spark, example_dir, output_dir):
    purge.retire_sold_out_products(spark, example_dir, output_dir)
    assert column(spark, output_dir, "products", "active") == [True, True, False, True]
    assert (
        purge.retire_sold_out_products(spark, output_dir, output_dir)
        .filter("changed")
        .isEmpty()
    )


def test_customer_merge_reassigns_orders_and_latest_reviews(spark, tmp_path):
    # The email addresses are synthetic.
    customers = make_records(
        "id email registered_at",
        (1, "Ana@shop.example ", "2023-05-01"),
        (2, "ana@shop.example", "2023-01-01"),
        (3, "", "2023-01-01"),
        (4, " ", "2023-01-01"),
        (5, "ben@shop.example", "2023-01-01"),
    )
    reviews = make_records(
        "id product_id customer_id reviewed_at",
        (1, 1, 2, "2024-01-01"),
        (2, 1, 1, "2024-02-01"),
        (3, 1, 5, "2024-01-01"),
    )
    data_dir = write_example_shop(tmp_path, customers=customers, reviews=reviews)
    merged = accounts.merge_duplicate_customers(spark, data_dir, data_dir)
    assert collect_tuples(merged, "customer_id", "survivor_id", "orders_moved") == [
        (1, 2, 2)
    ]
    assert accounts.merge_duplicate_customers(spark, data_dir, data_dir).isEmpty()

    assert column(spark, data_dir, "customers", "email")[0] == "ana@shop.example"
    assert column(spark, data_dir, "sales_orders", "customer_id") == [2, 2, 3, 4, 5, 2]
    assert column(spark, data_dir, "reviews", "customer_id") == [2, 5]
    assert collect_tuples(
        Dataset.open(spark, data_dir)[accounts.SUPERSEDED_REVIEWS], "id"
    ) == [(1,)]
