from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support.compare import (
    assert_matches_sql,
    collect_multiset,
    physical_plan,
    sql_tuples,
    collect_tuples,
)
from tests.support.shops import append_file, make_records, write_shop
from tillbook import Dataset
from tillbook.plans import end_to_end, publish
from tillbook.quality.statistics import run_lookup_costs
from tillbook.session import temporary_settings
from tillbook.sources.layout import LOOKUP_LAYOUTS, ClusteredLayout
from tillbook.sql import load_query


def part_files(shop: Dataset, name: str) -> list[Path]:
    return sorted(Path(urlparse(path).path) for path in shop[name].inputFiles())


def test_published_reports_preserve_row_order(spark, any_dir, output_dir):
    metrics = publish.publish_reports(spark, any_dir, output_dir)
    assert_matches_sql(metrics, any_dir, load_query("plans", "publish_reports"))
    published = Dataset.open(spark, output_dir)
    for name in publish.STANDARD_REPORTS:
        parts = [
            pq.read_table(part).to_pylist() for part in part_files(published, name)
        ]
        written_rows = [tuple(row.values()) for part in parts for row in part]
        assert written_rows == sql_tuples(any_dir, load_query("reports", name))


def test_export_overwrites_previous_output_and_supports_partition_pruning(
    spark, example_dir, any_dir, output_dir
):
    publish.export_sales_facts(spark, example_dir, output_dir)
    facts = publish.export_sales_facts(spark, any_dir, output_dir)
    assert_matches_sql(facts, any_dir, load_query("plans", "export_sales_facts"))
    plan = physical_plan(facts.filter("month = DATE '2024-02-01'"))
    assert (
        "2024-02-01"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )


def test_clustering_preserves_rows_and_returns_statistics(spark, any_dir, output_dir):
    statistics = publish.write_clustered_tables(spark, any_dir, output_dir)
    assert_matches_sql(
        statistics, any_dir, load_query("plans", "write_clustered_tables")
    )
    for name in LOOKUP_LAYOUTS:
        assert_matches_sql(
            Dataset.open(spark, output_dir)[name], any_dir, f"FROM {name}"
        )


def test_clustering_enables_file_skipping_and_splits_hot_key(
    spark, sample_dir, output_dir
):
    many_files_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    draft = Dataset.open(spark, sample_dir).draft(output_dir)
    with temporary_settings(spark, many_files_conf):
        draft.replace(
            "order_lines", draft["order_lines"], ClusteredLayout("product_id")
        )

    column_index = draft["order_lines"].columns.index("product_id")
    footers = map(pq.read_metadata, part_files(draft, "order_lines"))
    file_stats = [
        footer.row_group(0).column(column_index).statistics for footer in footers
    ]
    assert len(file_stats) == 40
    assert sum(stats.min <= 55 <= stats.max for stats in file_stats) <= 2
    assert sum(stats.min <= 1 <= stats.max for stats in file_stats) >= 3


def test_clustering_reduces_lookup_costs(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path, order_lines=make_records("id product_id", (1, 1), (2, 2))
    )
    append_file(
        shop_dir, "order_lines", make_records("id product_id", (3, 1), (4, 2), (5, 2))
    )

    def get_product_lookup_costs() -> list[tuple]:
        costs = run_lookup_costs(spark, shop_dir)
        return [
            row[2:]
            for row in collect_tuples(costs)
            if row[:2] == ("order_lines", "product_id")
        ]

    assert get_product_lookup_costs() == [(2, 2.5, 2.0, 2)]
    publish.write_clustered_tables(spark, shop_dir, shop_dir)
    assert get_product_lookup_costs() == [(2, 2.5, 1.0, 1)]


def test_rewrite_with_data_loss_is_not_published(
    spark, example_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(
        ClusteredLayout, "__call__", lambda _, df: df.filter("id <> 5").write
    )
    with pytest.raises(RuntimeError, match="lost, doubled or changed"):
        publish.write_clustered_tables(spark, example_dir, output_dir)
    assert Dataset.open(spark, output_dir).version == 0


def test_end_to_end_run_matches_sql(spark, awkward_dir, output_dir):
    metrics = end_to_end.run_end_to_end(spark, awkward_dir, output_dir)
    assert_matches_sql(metrics, awkward_dir, load_query("plans", "end_to_end"))
    assert_matches_sql(
        Dataset.open(spark, output_dir)["products"], awkward_dir, "FROM products"
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, example_dir, output_dir, monkeypatch
):
    reconcile = end_to_end.STAGES["stock"]

    def reconcile_and_crash(draft):
        reconcile(draft)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setitem(end_to_end.STAGES, "stock", reconcile_and_crash)
        end_to_end.run_end_to_end(spark, example_dir, output_dir)
    assert Dataset.open(spark, output_dir).version == 3

    for completed_stage in ("load", "totals", "reports"):
        monkeypatch.setitem(end_to_end.STAGES, completed_stage, None)
    metrics = end_to_end.run_end_to_end(spark, example_dir, output_dir)
    assert collect_tuples(metrics, "figure") == [(31,), (0,), (4,), (0,), (5,), (0,)]

    shop = Dataset.open(spark, output_dir)
    assert shop.version == 6 and shop[end_to_end.TEST_RESULTS].count() == 15
    assert collect_multiset(shop["products"], "id", "stock") == collect_multiset(
        [(1, 6), (2, 3), (3, 0), (4, 9)]
    )


def test_completed_run_is_rerun_only_when_input_changes(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(end_to_end, "STAGES", {"load": end_to_end.STAGES["load"]})
    shop_dir = write_shop(tmp_path / "shop", customers=make_records("id", (1,)))
    for _ in range(2):
        assert collect_tuples(
            end_to_end.run_end_to_end(spark, shop_dir, output_dir)
        ) == [(1, "load", 1)]
    assert Dataset.open(spark, output_dir).version == 1

    append_file(shop_dir, "customers", make_records("id", (2,)))
    assert collect_tuples(end_to_end.run_end_to_end(spark, shop_dir, output_dir)) == [
        (1, "load", 2)
    ]
