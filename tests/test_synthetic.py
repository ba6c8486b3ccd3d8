from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from hashlib import md5
from math import sqrt

import pytest

from tests.support.compare import (
    assert_binomial_count,
    assert_matches_sql,
    assert_uniform,
    collect_multiset,
    collect_records,
    collect_tuples,
)
from tests.support.shops import read_stored_records
from tillbook import Dataset
from tillbook.operators.constraints import ConstraintViolation
from tillbook.plans import seed
from tillbook.quality.integrity import all_passed, run_integrity_tests
from tillbook.reports.catalog import run_category_tree
from tillbook.schema import (
    ORDER_STATUSES,
    PAYMENT_METHODS,
    SETTLED_STATUSES,
    STORED_TABLES,
)
from tillbook.session import temporary_settings
from tillbook.sources.dataset import read_table
from tillbook.sql import load_query
from tillbook.synthetic import derived, generators
from tillbook.synthetic.generators import DEFAULT_NOW

GAPPED_IDS = [3, 4, 90, 1_000_000]


@pytest.fixture
def options(spark):
    """Return candidate rows to sample from, with sparse, unevenly spaced IDs."""
    return spark.sql(
        f"SELECT id, id AS price FROM explode(array{tuple(GAPPED_IDS)}) AS t(id)"
    )


def values(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows]


def assert_uniform_spans(durations: list[timedelta], days: int) -> None:
    assert_uniform(
        [10 * duration // timedelta(days=days) for duration in durations], range(10)
    )


def assert_uniform_until_now(timestamps: list[datetime], days: int) -> None:
    assert_uniform_spans(
        [timestamp - DEFAULT_NOW + timedelta(days=days) for timestamp in timestamps],
        days,
    )


def test_generate_customers(spark):
    rows = collect_records(generators.generate_customers(spark, 6_000))
    assert values(rows, "id") == list(range(1, 6_001))
    assert (rows[11]["email"], rows[11]["name"]) == (
        "cliente12@example.com",
        "Cliente Demo 12",
    )
    assert_uniform(values(rows, "country"), generators.DEMO_COUNTRIES)
    assert_uniform_until_now(values(rows, "registered_at"), 730)


def test_generate_products(options):
    rows = collect_records(generators.generate_products(options, 100_000).orderBy("id"))
    assert [rows[6]["sku"], rows[-1]["sku"]] == ["SKU-00007", "SKU-100000"]
    assert_uniform(values(rows, "category_id"), GAPPED_IDS)
    assert_uniform(values(rows, "stock"), range(200))
    assert_uniform(
        [min((price - 10) // 49, 9) for price in values(rows, "price")], range(10)
    )
    assert_binomial_count(sum(values(rows, "active")), len(rows), 0.9)
    assert_uniform_until_now(values(rows, "created_at"), 600)
    tolerance = Decimal("0.005")
    for row in rows:
        assert 10 <= row["price"] <= 500
        assert row["cost"] >= row["price"] * Decimal("0.4") - tolerance
        assert row["cost"] <= row["price"] * Decimal("0.7") + tolerance


def test_generate_orders(options):
    rows = collect_records(generators.generate_orders(options, 8_000))
    assert sorted(values(rows, "id")) == list(range(1, 8_001)) and set(
        values(rows, "total")
    ) == {0}
    assert_uniform(values(rows, "customer_id"), GAPPED_IDS)
    assert_uniform(values(rows, "status"), ORDER_STATUSES)
    assert_uniform_until_now(values(rows, "ordered_at"), 365)


def test_dense_and_sparse_ids_are_sampled_identically(spark, options):
    sparse = dict(
        collect_tuples(generators.generate_orders(options, 200), "id", "customer_id")
    )
    dense = collect_tuples(
        generators.generate_orders(spark.range(4), 200), "id", "customer_id"
    )
    assert {
        order_id: GAPPED_IDS[customer_id] for order_id, customer_id in dense
    } == sparse


def test_generate_orders_raises_without_customers(options):
    with pytest.raises(ValueError, match="no customer_id"):
        generators.generate_orders(options.limit(0), 5)


def test_generate_order_lines(spark, options):
    rows = collect_records(generators.generate_order_lines(spark.range(4_000), options))
    line_counts = Counter(values(rows, "order_id"))
    assert len(line_counts) == 4_000
    assert {(row["order_id"], row["line_no"]) for row in rows} == {
        (order_id, n)
        for order_id, count in line_counts.items()
        for n in range(1, count + 1)
    }
    assert_uniform(line_counts.values(), range(1, 6))
    assert_uniform(values(rows, "product_id"), GAPPED_IDS)
    assert_uniform(values(rows, "quantity"), range(1, 5))
    assert values(rows, "unit_price") == values(rows, "product_id")


def test_payments_are_consistent_with_orders(spark, sample_dir):
    orders = {
        row["id"]: row
        for row in read_stored_records(sample_dir, "sales_orders")
        if row["total"] > 0
    }
    rows = collect_records(derived.run_derive_payments(spark, sample_dir))
    assert sorted(values(rows, "order_id")) == sorted(orders)
    assert all(row["amount"] == orders[row["order_id"]]["total"] for row in rows)
    assert {(row["order_status"], row["status"]) for row in rows} == {
        ("pending", "pending"),
        ("cancelled", "failed"),
        ("cancelled", "refunded"),
        *((status, "succeeded") for status in SETTLED_STATUSES),
    }
    assert_uniform(values(rows, "method"), PAYMENT_METHODS)
    delays = [row["paid_at"] - orders[row["order_id"]]["ordered_at"] for row in rows]
    assert_uniform_spans(delays, 2)


def test_sale_movements_match_reference_sql(spark, any_dir):
    movements = derived.run_derive_sale_movements(spark, any_dir)
    assert_matches_sql(
        movements, any_dir, load_query("synthetic", "derive_sale_movements")
    )


def test_derive_restocks(spark):
    rows = collect_records(derived.derive_restocks(spark.range(5_000)))
    assert (
        len({(row["product_id"], row["restock_no"]) for row in rows})
        == len(rows)
        == 15_000
    )
    assert {(row["kind"], row["order_id"]) for row in rows} == {("in", None)}
    assert_uniform(values(rows, "quantity"), range(20, 120))
    assert_uniform_until_now(values(rows, "moved_at"), 400)


def test_sampling_depends_only_on_seed(spark, sample_dir):
    lines = read_table(spark, sample_dir, "order_lines")
    population = collect_multiset(lines)
    sample = collect_multiset(derived.sample_order_lines(lines))
    assert sample <= population
    assert_binomial_count(sample.total(), population.total(), 0.35)
    assert collect_multiset(derived.sample_order_lines(lines.repartition(7))) == sample
    overlap = collect_multiset(derived.sample_order_lines(lines, seed=43)) & sample
    assert_binomial_count(overlap.total(), sample.total(), 0.35)


def test_reviews_are_sampled_from_purchases_and_unique_per_product_and_customer(
    spark, sample_dir
):
    orders = {
        order["id"]: order for order in read_stored_records(sample_dir, "sales_orders")
    }
    purchases = {
        line["id"]: (line["product_id"], order["customer_id"], order["ordered_at"])
        for line in read_stored_records(sample_dir, "order_lines")
        if (order := orders.get(line["order_id"]))
    }
    rows = collect_records(derived.run_derive_reviews(spark, sample_dir))
    pairs = [(row["product_id"], row["customer_id"]) for row in rows]
    assert len(set(pairs)) == len(pairs)
    assert pairs == [purchases[row["line_id"]][:2] for row in rows]

    probabilities = [
        1 - 0.65**n
        for n in Counter(purchase[:2] for purchase in purchases.values()).values()
    ]
    assert abs(len(rows) - sum(probabilities)) <= 5 * sqrt(
        sum(p * (1 - p) for p in probabilities)
    )
    assert_uniform(values(rows, "rating"), range(1, 6))
    assert_uniform(values(rows, "comment"), derived.REVIEW_COMMENTS)
    assert_uniform_spans(
        [row["reviewed_at"] - purchases[row["line_id"]][2] for row in rows], 20
    )


def test_seeded_shop_is_valid_and_independent_of_partitioning(
    spark, output_dir, request
):
    summary = {
        name: counts
        for name, *counts in collect_tuples(seed.seed_shop(spark, output_dir))
    }
    assert {tuple(counts[1:]) for counts in summary.values()} == {(0, 0)}
    assert summary["stock_movements"][0] == summary["order_lines"][0] + 600
    assert [summary[name][0] for name in ("payments", "order_audit")] == [2_000, 0]
    assert all_passed(run_integrity_tests(spark, output_dir))
    assert collect_multiset(run_category_tree(spark, output_dir), "level") == {
        (1,): 4,
        (2,): 9,
        (3,): 3,
    }

    first = Dataset.open(spark, output_dir)
    request.getfixturevalue("tiny_blocks")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        seed.seed_shop(spark, output_dir)
    second = Dataset.open(spark, output_dir)
    assert second.version == 2
    for table in STORED_TABLES:
        assert collect_multiset(second[table.name]) == collect_multiset(
            first[table.name]
        )


def test_invalid_seed_data_does_not_overwrite_existing_shop(
    spark, example_dir, output_dir, monkeypatch
):
    Dataset.open(spark, example_dir).draft(output_dir).publish()
    monkeypatch.setattr(generators, "DEMO_COUNTRIES", ("x" * 61,))
    with pytest.raises(ConstraintViolation, match="customers length:country"):
        seed.seed_shop_like(spark, example_dir, output_dir)
    assert Dataset.open(spark, output_dir)["categories"].count() == 4


def test_rebuild_matches_reference_sql_and_assigns_sequential_ids(
    spark, any_dir, output_dir
):
    summary = seed.rebuild_derived_tables(spark, any_dir, output_dir)
    assert_matches_sql(summary, any_dir, load_query("plans", "rebuild_derived_tables"))
    for name in ("payments", "stock_movements", "reviews"):
        ids = sorted(collect_tuples(Dataset.open(spark, output_dir)[name], "id"))
        assert ids and ids == [(n,) for n in range(1, len(ids) + 1)]


@pytest.mark.parametrize(
    "query",
    [
        generators.run_generate_customers,
        generators.run_generate_products,
        generators.run_generate_orders,
        generators.run_generate_order_lines,
        derived.run_derive_payments,
        derived.run_derive_restocks,
        derived.run_sample_order_lines,
    ],
)
def test_generated_rows_are_reproducible_in_another_engine(spark, sample_dir, query):
    sql = load_query("synthetic", query.__name__.removeprefix("run_"))
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


def test_generated_customers_match_python_reference(spark):
    def random_int(name: str, key: int, upper_bound: int) -> int:
        return (
            int(md5(f"7:customers:{name}:{key}".encode()).hexdigest()[:15], 16)
            % upper_bound
        )

    def make_customer(n: int) -> tuple:
        account_age = timedelta(
            microseconds=1 + random_int("registered_at", n, 730 * 86_400 * 10**6)
        )
        country = generators.DEMO_COUNTRIES[random_int("country", n, 6)]
        return (
            n,
            f"cliente{n}@example.com",
            f"Cliente Demo {n}",
            country,
            DEFAULT_NOW - account_age,
        )

    generated = generators.generate_customers(spark, 500, seed=7)
    assert collect_multiset(generated) == collect_multiset(
        map(make_customer, range(1, 501))
    )
