import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    collect_multiset,
    count_spark_jobs,
    count_join_tasks,
    physical_plan,
    count_shuffled_rows,
)
from tests.support.shops import make_records, write_shop
from tillbook.operators.constraints import find_orphan_rows
from tillbook.operators.skew import salted_join, salts_by_hot_key
from tillbook.plans.orders import with_line_totals
from tillbook.quality.audits import mismatched_totals
from tillbook.quality.integrity import integrity_tests
from tillbook.reports.revenue import month_totals
from tillbook.reports.sales import join_lines_to_orders
from tillbook.schema import ORDER_LINES
from tillbook.session import get_shuffle_partitions, temporary_settings
from tillbook.sources.buckets import Buckets
from tillbook.sources.dataset import Dataset
from tillbook.sources.scratch import materialize

LINES, ORDERS = 6_000, 400


@pytest.fixture(scope="module")
def lines(spark):
    """Create skewed lines: 1/3 for order 1, 1/6 for a missing order, 1/6 with a null order_id."""
    order_id_expr = """CASE WHEN id % 6 < 2 THEN 1 WHEN id % 6 = 2 THEN -9000000000
                       WHEN id % 6 > 3 THEN id % 499 END AS order_id"""
    return materialize(spark.range(LINES).selectExpr("id", order_id_expr))


@pytest.fixture(scope="module")
def orders(spark):
    return materialize(spark.range(ORDERS).selectExpr("id", "id * 2 AS total"))


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Create a dataset of paid orders, each with one line and one failed payment."""
    ids = range(ORDERS)
    shop_dir = write_shop(
        tmp_path_factory.mktemp("shop"),
        sales_orders=make_records("id status", *((n, "paid") for n in ids)),
        order_lines=make_records("id order_id", *((n, n) for n in ids)),
        payments=make_records("id order_id status", *((n, n, "failed") for n in ids)),
    )
    return Dataset.open(spark, shop_dir)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    spark, lines, orders, tiny_blocks, no_broadcasts, how
):
    duplicate_and_null_keys = spark.sql("VALUES (1L, -1L), (NULL, -2L)")
    parent = orders.withColumnRenamed("id", "order_id").union(duplicate_and_null_keys)
    joined = salted_join(lines, parent, "order_id", "id", how)
    expected = lines.join(parent, "order_id", how)
    assert "_salt" in physical_plan(joined)
    assert joined.columns == expected.columns and collect_multiset(
        joined
    ) == collect_multiset(expected)


def test_salt_counts_are_proportional_to_hot_key_frequency(lines, tiny_blocks):
    assert salts_by_hot_key(lines, "order_id") == {1: 22, None: 11, -9_000_000_000: 11}
    assert salts_by_hot_key(lines.filter("order_id > 1"), "order_id") == {}
    assert salts_by_hot_key(lines.filter("id < 0"), "order_id") == {}


def test_small_sample_detects_hot_key_in_large_table(spark):
    df = spark.range(9_000_000).selectExpr("if(id % 3 = 0, 'hot', string(id)) AS name")
    assert list(salts_by_hot_key(df, "name")) == ["hot"]


def test_salting_reduces_partition_skew_and_replicates_only_hot_key(
    spark, lines, orders, tiny_blocks, no_broadcasts
):
    def get_max_partition_rows(df):
        return max(collect_multiset(df.select(F.spark_partition_id())).values())

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            get_max_partition_rows(lines.join(orders, lines.order_id == orders.id))
            > LINES / 3
        )
        assert get_max_partition_rows(join_lines_to_orders(lines, orders)) < LINES / 6
        assert (
            get_max_partition_rows(
                find_orphan_rows(lines, ORDER_LINES.field("order_id"), orders)
            )
            < LINES / 10
        )
    joined = join_lines_to_orders(lines, orders)
    joined.collect()
    assert count_shuffled_rows(joined) == LINES * 5 / 6 + ORDERS + 21


@pytest.mark.parametrize("kept", ["order_id > 1", "true"], ids=["even", "hot"])
def test_large_join_partitions_are_not_coalesced(
    lines, orders, tiny_blocks, no_broadcasts, kept
):
    df = lines.filter(kept)
    for joined in (
        find_orphan_rows(df, ORDER_LINES.field("order_id"), orders),
        join_lines_to_orders(df, orders),
    ):
        rows_per_partition = collect_multiset(joined.select(F.spark_partition_id()))
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_large_integrity_check_joins_use_all_shuffle_partitions(
    spark, shop, tiny_blocks, no_broadcasts
):
    results = integrity_tests(shop)
    observed = {row.check_name: row.observed for row in results.collect()}
    assert observed["total_mismatches"] == observed["unsuccessful_payments"] == ORDERS
    assert count_join_tasks(results, "order_id") == [get_shuffle_partitions(spark)] * 3


@pytest.mark.parametrize(
    ("totals", "key"),
    [
        (with_line_totals, "id"),
        (mismatched_totals, "order_id"),
        (month_totals, "order_id"),
    ],
)
def test_large_line_totals_join_uses_all_shuffle_partitions(
    spark, shop, tiny_blocks, no_broadcasts, totals, key
):
    result = totals(shop["sales_orders"], shop["order_lines"])
    result.collect()
    assert count_join_tasks(result, key) == [get_shuffle_partitions(spark)]


def test_join_to_small_parent_does_not_shuffle_large_table(lines, orders, tiny_blocks):
    joined = join_lines_to_orders(lines.filter("order_id > 1"), orders)
    joined.collect()
    assert count_shuffled_rows(joined) <= ORDERS


def test_large_tables_in_matching_buckets_are_not_shuffled(
    spark, lines, orders, tiny_blocks, no_broadcasts, tmp_path
):
    def create_bucketed_df(df, key):
        buckets = Buckets(key, 4)
        return buckets.read(spark, buckets.write(df, str(tmp_path)), df.schema)

    joined = join_lines_to_orders(
        create_bucketed_df(lines.filter("order_id > 1"), "order_id"),
        create_bucketed_df(orders, "id"),
    )
    assert "Exchange" not in physical_plan(joined)


def test_small_table_join_skips_hot_key_sampling(spark, lines, orders):
    assert count_spark_jobs(spark, lambda: join_lines_to_orders(lines, orders)) == 0


def test_salted_join_rejects_join_types_that_emit_replicated_rows(lines, orders):
    with pytest.raises(ValueError, match="only in these joins"):
        salted_join(lines, orders, "id", "id", "full")
