import pytest

from tests.support.awkward import make_edge_case_shop
from tests.support.compare import assert_matches_sql, collect_multiset, collect_tuples
from tests.support.shops import (
    append_file,
    read_stored_records,
    make_records,
    make_example_shop,
    write_shop,
)
from tillbook import Dataset
from tillbook.operators.ledger import MAX_STOCK
from tillbook.plans import catch_up, feeds, orders, stock
from tillbook.plans.feeds import apply_shop_feeds
from tillbook.plans.outcomes import OUTCOMES_TABLE
from tillbook.plans.point_changes import update_order
from tillbook.schema import MOVEMENT_KINDS, ORDER_STATUSES
from tillbook.sql import load_query
from tillbook.streaming.feeds import stream_shop_feeds


class ReferenceFeedModel:
    """Pure-Python reference that applies order updates and stock movements row by row."""

    def __init__(self, folder: str):
        target_tables = ("sales_orders", "order_audit", "products", "stock_movements")
        self.tables = {
            name: {row["id"]: row for row in read_stored_records(folder, name)}
            for name in target_tables
        }
        self.last_ids = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        results = []
        for feed, handler in (
            ("order_updates", self.update),
            ("movement_feed", self.move),
        ):
            self.tables[f"{feed}_quarantine"] = {}
            for seq, row in sorted(
                {row["seq"]: row for row in read_stored_records(folder, feed)}.items()
            ):
                outcome, log_id, target = handler(row)
                results.append((feed, seq, outcome, log_id, target))
                if outcome != "applied":
                    self.tables[f"{feed}_quarantine"][seq] = row | {"outcome": outcome}
        self.outcomes = [
            (*row, *map(final_state.get, ("status", "total", "stock")))
            for *row, final_state in results
        ]

    def log(self, table_name: str, *values: object) -> int:
        new_id = self.last_ids[table_name] = self.last_ids[table_name] + 1
        self.tables[table_name][new_id] = dict(enumerate([new_id, *values]))
        return new_id

    def update(self, row: dict) -> tuple:
        order = self.tables["sales_orders"].get(row["order_id"])
        log_id = None
        if row["status"] not in (*ORDER_STATUSES, None):
            return "domain", None, {}
        if order is None or (row["total"] or 0) < 0:
            return "invalid", None, {}
        if row["status"] not in (order["status"], None):
            change = order["id"], order["status"], row["status"], row["changed_at"]
            log_id = self.log("order_audit", *change)
        order |= {
            name: row[name] for name in ("status", "total") if row[name] is not None
        }
        return "applied", log_id, order

    def move(self, row: dict) -> tuple:
        _, product_id, kind, quantity, reason, moved_at = row.values()
        product = self.tables["products"].get(product_id)
        if kind not in (*MOVEMENT_KINDS, None):
            return "domain", None, {}
        if product is None or kind is None or (quantity or 0) < 1:
            return "invalid", None, {}
        new_stock = product["stock"] + (quantity if kind == "in" else -quantity)
        if new_stock > MAX_STOCK or kind == "out" and new_stock < 0:
            return "stock", None, {}
        product["stock"] = new_stock
        log_id = self.log(
            "stock_movements", product_id, kind, quantity, reason, None, moved_at
        )
        return "applied", log_id, product


def assert_matches_reference(outcomes_df, folder: str, output_dir: str) -> None:
    expected = ReferenceFeedModel(folder)
    shop = Dataset.open(outcomes_df.sparkSession, output_dir)
    assert collect_multiset(outcomes_df) == collect_multiset(expected.outcomes)
    for name, rows in expected.tables.items():
        stored_df = shop[name].drop("broken_rules")
        assert collect_multiset(stored_df) == collect_multiset(
            tuple(row.values()) for row in rows.values()
        )


def test_feeds_match_row_by_row_reference(spark, any_dir, output_dir):
    assert_matches_reference(
        apply_shop_feeds(spark, any_dir, output_dir), any_dir, output_dir
    )


def test_incremental_batch_and_stream_produce_same_tables(spark, tmp_path, output_dir):
    shop = make_edge_case_shop()
    feed_rows = {name: shop.pop(name) for name in ("order_updates", "movement_feed")}
    folder = write_shop(tmp_path / "shop", **shop)
    for fraction in (0.5, 1):
        for name, rows in feed_rows.items():
            append_file(
                folder,
                name,
                sorted(rows, key=lambda row: row["seq"])[: int(fraction * len(rows))],
            )
        stream_df = stream_shop_feeds(spark, folder, output_dir)
        batch_df = apply_shop_feeds(spark, folder, folder)
    assert_matches_reference(stream_df, folder, output_dir)
    assert_matches_reference(batch_df, folder, folder)


def test_returns_expected_outcomes_without_replaying_rows_applied_by_other_jobs(
    spark, tmp_path
):
    update_columns = "seq order_id status total"
    movement_columns = "seq product_id kind quantity"
    folder = write_shop(
        tmp_path,
        **make_example_shop(),
        order_updates=make_records(
            update_columns, (1, 2, "paid", None), (2, 2, "shipped", None)
        ),
        movement_feed=make_records(movement_columns, (1, 1, "in", 10)),
    )
    orders.merge_order_updates(spark, folder, folder)
    stock.book_inbound_deliveries(spark, folder, folder)
    updates = [
        (3, 2, "delivered", None),
        (4, 2, None, 7),
        (5, 99, "Paid", None),
        (6, 2, None, -1),
    ]
    append_file(folder, "order_updates", make_records(update_columns, *updates))
    movements = [
        (2, 1, "in", MAX_STOCK),
        (3, 1, "out", 16),
        (4, 1, "out", 15),
        (5, 1, "in", MAX_STOCK),
    ]
    append_file(
        folder,
        "movement_feed",
        make_records(movement_columns, *movements, (6, 1, None, 1)),
    )
    assert sorted(collect_tuples(apply_shop_feeds(spark, folder, folder))) == [
        ("movement_feed", 1, "applied", 4, None, None, MAX_STOCK),
        ("movement_feed", 2, "stock", None, None, None, None),
        ("movement_feed", 3, "stock", None, None, None, None),
        ("movement_feed", 4, "applied", 5, None, None, MAX_STOCK),
        ("movement_feed", 5, "applied", 6, None, None, MAX_STOCK),
        ("movement_feed", 6, "invalid", None, None, None, None),
        ("order_updates", 1, "applied", None, "delivered", 7, None),
        ("order_updates", 2, "applied", None, "delivered", 7, None),
        ("order_updates", 3, "applied", 2, "delivered", 7, None),
        ("order_updates", 4, "applied", None, "delivered", 7, None),
        ("order_updates", 5, "domain", None, None, None, None),
        ("order_updates", 6, "invalid", None, None, None, None),
    ]


def test_rerun_does_not_overwrite_later_changes_or_apply_rejected_rows(spark, tmp_path):
    folder = write_shop(
        tmp_path,
        **make_example_shop(),
        order_updates=make_records(
            "seq order_id status", (1, 2, "paid"), (2, 2, "Paid")
        ),
        movement_feed=make_records(
            "seq product_id kind quantity", (1, 1, "out", 8), (2, 1, "in", 10)
        ),
    )
    orders.audit_status_changes(spark, folder, folder)
    update_order(spark, folder, 2, "delivered")
    outcomes = collect_multiset(apply_shop_feeds(spark, folder, folder), "outcome")
    assert outcomes == {("applied",): 2, ("domain",): 1, ("stock",): 1}
    assert orders.audit_status_changes(spark, folder, folder).isEmpty()
    stock.apply_stock_movements(spark, folder, folder)

    shop = Dataset.open(spark, folder)
    assert collect_multiset(shop[OUTCOMES_TABLE], "outcome") == outcomes
    assert collect_tuples(shop["sales_orders"].filter("id = 2"), "status") == [
        ("delivered",)
    ]
    assert collect_multiset(
        shop["order_audit"], "id", "new_status"
    ) == collect_multiset([(1, "paid"), (2, "delivered")])
    assert collect_tuples(shop["products"].filter("id = 1"), "stock") == [(15,)]
    assert collect_tuples(shop["order_updates_quarantine"], "status", "outcome") == [
        ("Paid", "domain")
    ]
    assert collect_tuples(shop["movement_feed_quarantine"], "seq", "outcome") == [
        (1, "stock")
    ]


def test_pipeline_resumes_after_crash_with_same_result(spark, tmp_path, monkeypatch):
    folder = write_shop(tmp_path, **make_edge_case_shop())
    original_apply_feeds = feeds.apply_feeds

    def apply_and_crash(draft):
        original_apply_feeds(draft)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(feeds, "apply_feeds", apply_and_crash)
        catch_up.apply_changes_once(spark, folder, folder)
    assert Dataset.open(spark, folder).version == 3
    for _ in range(2):
        result_df = catch_up.apply_changes_once(spark, folder, folder)
        assert_matches_sql(result_df, folder, load_query("plans", "apply_changes_once"))

    shop = Dataset.open(spark, folder)
    rejected_df = result_df.filter("outcome <> 'applied'")
    assert shop.version == 7
    for feed in ("order_updates", "movement_feed"):
        expected = collect_multiset(
            rejected_df.filter(rejected_df.feed == feed), "seq", "outcome"
        )
        assert (
            collect_multiset(shop[f"{feed}_quarantine"], "seq", "outcome") == expected
        )
