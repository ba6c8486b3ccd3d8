import os
from concurrent.futures import ThreadPoolExecutor
from random import Random
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward import make_edge_case_shop
from tests.support.compare import assert_matches_sql, collect_multiset, collect_tuples
from tests.support.intake_model import validate_rows
from tests.support.shops import (
    append_file,
    read_stored_records,
    make_records,
    make_example_shop,
    write_shop,
)
from tillbook import Dataset
from tillbook.plans.storage import compact_tables
from tillbook.schema import INTAKE_TARGETS
from tillbook.sources.dataset import Draft
from tillbook.sql import load_query
from tillbook.streaming import intake, orders, runner, stock
from tillbook.streaming.runner import TriggerConfig


def make_sql_assertion(name: str):
    return lambda result, folder: assert_matches_sql(
        result, folder, load_query("streaming", name)
    )


def reference_decisions(folder: str) -> list[tuple]:
    balances = {
        product["id"]: product["stock"]
        for product in read_stored_records(folder, "products")
    }
    expected = []
    for seq, row in sorted(
        {
            row["seq"]: row for row in read_stored_records(folder, "movement_feed")
        }.items()
    ):
        product_id = row["product_id"]
        quantity = row["quantity"] or 0
        if (
            product_id not in balances
            or row["kind"] not in ("in", "out")
            or quantity <= 0
        ):
            expected.append((seq, product_id, False, None))
            continue
        accepted = row["kind"] == "in" or balances[product_id] >= quantity
        if accepted:
            balances[product_id] += quantity if row["kind"] == "in" else -quantity
        expected.append((seq, product_id, accepted, balances[product_id]))
    return expected


def matches_stock_model(result, folder: str) -> None:
    assert collect_multiset(result) == collect_multiset(reference_decisions(folder))
    assert_matches_sql(result, folder, load_query("streaming", "stock_levels"))


def matches_intake_model(result, folder: str) -> None:
    assert collect_multiset(result) == collect_multiset(
        (row.seq, row.target, row.verdict) for row in validate_rows(folder)
    )
    assert_matches_sql(result, folder, load_query("streaming", "intake_quarantine"))


# Maps each job to its streaming source tables and the assertion for its result.
JOBS = {
    stock.stream_stock_levels: (["movement_feed"], matches_stock_model),
    stock.stream_daily_stock_flow: (
        ["movement_feed"],
        make_sql_assertion("daily_stock_flow"),
    ),
    orders.stream_status_audit: (["order_updates"], make_sql_assertion("status_audit")),
    orders.stream_order_totals: (["order_lines"], make_sql_assertion("order_totals")),
    orders.stream_monthly_revenue: (
        ["order_lines"],
        make_sql_assertion("monthly_revenue"),
    ),
    orders.stream_payment_matching: (
        ["sales_orders", "payments"],
        make_sql_assertion("payment_matching"),
    ),
    intake.stream_intake_quarantine: (["intake_rows"], matches_intake_model),
}
JOBS_REQUIRING_SEQ_ORDER = (stock.stream_stock_levels, orders.stream_status_audit)


def split_into_three_batches(rows: list[dict], sort_by_seq: bool) -> list[list[dict]]:
    """Split rows into three batches. For feeds, later batches also duplicate rows from the first."""
    rows = sorted(rows, key=lambda row: row["seq"]) if sort_by_seq else rows
    size = len(rows) // 3
    first, *rest = rows[:size], rows[size : 2 * size], rows[2 * size :]
    duplicates = Random(1).sample(first, 20) if "seq" in rows[0] else []
    return [first, *(batch[::-1] + duplicates for batch in rest)]


def inject_crash_after_publish(monkeypatch) -> None:
    publish = Draft.publish

    def publish_and_crash(draft: Draft, **metadata) -> None:
        publish(draft, **metadata)
        raise OSError("made-up crash")

    monkeypatch.setattr(Draft, "publish", publish_and_crash)


@pytest.mark.parametrize("job", JOBS)
def test_single_run_processes_all_available_data(spark, sample_dir, output_dir, job):
    _, assert_result = JOBS[job]
    assert_result(job(spark, sample_dir, output_dir), sample_dir)


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unaffected_by_batching_restarts_and_replay(
    spark, tmp_path, output_dir, tiny_blocks, monkeypatch, job
):
    """Crash after a batch is published but before Spark commits it, forcing a replay."""
    source_tables, assert_result = JOBS[job]
    shop = make_edge_case_shop()
    batches_by_table = {
        name: split_into_three_batches(shop.pop(name), job in JOBS_REQUIRING_SEQ_ORDER)
        for name in source_tables
    }
    folder = write_shop(tmp_path / "shop", **shop)

    def append_batch_and_run(batch_index: int):
        for name, batches in batches_by_table.items():
            append_file(folder, name, batches[batch_index])
        return job(spark, folder, output_dir, TriggerConfig(chunk_bits=6))

    append_batch_and_run(0)
    expect_crash = pytest.raises(StreamingQueryException, match="made-up crash")
    with monkeypatch.context() as patch, expect_crash:
        inject_crash_after_publish(patch)
        append_batch_and_run(1)
    assert_result(append_batch_and_run(2), folder)
    assert Dataset.open(spark, output_dir).notes["batch_id"] == 2


def test_batch_is_retried_after_failure_before_publish(
    spark, tmp_path, output_dir, monkeypatch
):
    feed = make_records(
        "seq product_id kind quantity", (1, 1, "out", 6), (2, 1, "in", 10)
    )
    folder = write_shop(tmp_path / "shop", **make_example_shop(), movement_feed=feed)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        append = Draft.append
        patch.setattr(Draft, "append", lambda *args: append(*args).made_up_crash)
        stock.stream_stock_levels(spark, folder, output_dir)
    assert Dataset.open(spark, output_dir)[stock.DECISIONS_TABLE].isEmpty()

    decisions = stock.stream_stock_levels(spark, folder, output_dir)
    assert collect_multiset(decisions) == collect_multiset(
        [(1, 1, False, 5), (2, 1, True, 15)]
    )
    products = Dataset.open(spark, folder)["products"]
    output = Dataset.open(spark, output_dir)
    assert collect_multiset(
        stock.get_current_stock(products, output)
    ) == collect_multiset([(1, 15), (2, 7), (3, 0), (4, 9)])


def test_processes_late_rows_on_arrival_and_skips_duplicates(
    spark, tmp_path, output_dir
):
    columns = "seq product_id kind quantity"
    on_time = make_records(columns, (1, 1, "out", 2), (3, 1, "in", 10))
    folder = write_shop(tmp_path / "shop", **make_example_shop(), movement_feed=on_time)
    stock.stream_stock_levels(spark, folder, output_dir)

    append_file(
        folder, "movement_feed", on_time + make_records(columns, (2, 1, "out", 6))
    )
    append_file(folder, "movement_feed", [])
    decisions = stock.stream_stock_levels(
        spark, folder, output_dir, TriggerConfig(max_files_per_batch=1)
    )
    assert collect_multiset(decisions) == collect_multiset(
        [(1, 1, True, 3), (3, 1, True, 13), (2, 1, True, 7)]
    )


def test_payment_is_buffered_only_until_its_order_arrives(spark, tmp_path, output_dir):
    payments = make_records(
        "id order_id status paid_at",
        (1, 1, "succeeded", "2024-01-03"),
        (2, 1, "succeeded", "2024-01-03 00:00:00.000001"),
        (3, 2, "succeeded", "2024-01-01"),
        (4, 2, "failed", "2024-01-01"),
    )
    folder = write_shop(tmp_path / "shop", payments=payments)

    def run_payment_matching() -> list[list[int]]:
        matched = orders.stream_payment_matching(spark, folder, output_dir)
        unmatched = orders.get_unmatched_payments(Dataset.open(spark, output_dir))
        return [
            sorted(row.payment_id for row in df.collect())
            for df in (matched, unmatched)
        ]

    assert run_payment_matching() == [[], [1, 2, 3]]
    append_file(
        folder, "sales_orders", make_records("id ordered_at", (1, "2024-01-01"))
    )
    assert run_payment_matching() == [[1], [3]]


def test_no_data_loss_with_compaction_or_old_source_files(spark, tmp_path, output_dir):
    def run_stream() -> Dataset:
        trigger = TriggerConfig(max_files_per_batch=1)
        job = runner.StreamJob("copy", spark, str(tmp_path), output_dir, trigger)
        feed = job.read("order_updates").select("seq")
        job.start_output({"log": "seq long"})
        return job.run(lambda: feed, lambda batch, draft: draft.append("log", batch))

    for seq in range(5):
        append_file(tmp_path, "order_updates", make_records("seq", (seq,)))
    run_stream()
    assert collect_tuples(
        compact_tables(spark, output_dir, output_dir, max_folders=3)
    ) == [("log", 5, 2)]
    append_file(tmp_path, "order_updates", make_records("seq", (5,)))
    os.utime(tmp_path / "order_updates.parquet" / "part-0005.parquet", (1e9, 1e9))
    output = run_stream()

    assert collect_multiset(output["log"]) == collect_multiset(
        (seq,) for seq in range(6)
    )
    row_counts = [
        spark.read.parquet(folder).count() for folder in output.tables["log"].folders
    ]
    assert row_counts == [1, 4, 1]


def test_trigger_config_limits_files_per_batch(spark, tmp_path, output_dir):
    shop = make_example_shop()
    lines = shop.pop("order_lines")
    folder = write_shop(tmp_path / "shop", **shop, order_lines=lines[3:])
    append_file(folder, "order_lines", lines[:3])
    report = orders.stream_monthly_revenue(
        spark, folder, output_dir, TriggerConfig(max_files_per_batch=1)
    )
    assert collect_tuples(report, "cumulative_revenue") == [(40,), (60,), (60,), (75,)]
    assert Dataset.open(spark, output_dir).notes["batch_id"] == 1


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path, output_dir):
    folder = write_shop(tmp_path / "shop", **make_example_shop())

    def wait_for_batch(batch_id: int) -> None:
        deadline = monotonic() + 120
        while Dataset.published(spark, output_dir).notes.get("batch_id") != batch_id:
            assert monotonic() < deadline and not future.done()
            sleep(0.1)

    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(poll_interval="100 milliseconds")
        future = pool.submit(
            orders.stream_status_audit, spark, folder, output_dir, trigger
        )
        try:
            wait_for_batch(0)
            updates = [(1, 2, "paid"), (2, 2, "paid"), (3, 2, "shipped")]
            append_file(
                folder, "order_updates", make_records("seq order_id status", *updates)
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    audit_rows = sorted(
        collect_tuples(future.result(), "seq", "old_status", "new_status")
    )
    assert audit_rows == [(1, "pending", "paid"), (3, "paid", "shipped")]


def test_stream_rejects_resume_from_different_source(
    spark, example_dir, small_dir, output_dir
):
    orders.stream_monthly_revenue(spark, example_dir, output_dir)
    with pytest.raises(ValueError, match="wasn't written by"):
        orders.stream_monthly_revenue(spark, small_dir, output_dir)


def test_stages_typed_valid_rows_and_quarantines_invalid_payloads(
    spark, awkward_dir, output_dir
):
    intake.stream_intake_quarantine(spark, awkward_dir, output_dir)
    output = Dataset.open(spark, output_dir)
    records = validate_rows(awkward_dir)
    for table in INTAKE_TARGETS:
        valid = [
            record
            for record in records
            if record.verdict == "ok" and record.target == table.name
        ]
        staged = output[intake.get_staging_table_name(table)]
        assert collect_multiset(staged) == collect_multiset(
            (record.seq, *record.values.values()) for record in valid
        )

    payloads = {
        row["seq"]: row["payload"]
        for row in read_stored_records(awkward_dir, "intake_rows")
    }
    invalid = [
        (record.seq, payloads[record.seq])
        for record in records
        if record.verdict != "ok"
    ]
    assert collect_multiset(
        output[intake.QUARANTINE_TABLE], "seq", "payload"
    ) == collect_multiset(invalid)
