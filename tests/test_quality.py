from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.support.compare import (
    assert_matches_sql,
    collect_multiset,
    physical_plan,
    collect_tuples,
)
from tests.support.shops import read_stored_records, make_records, write_shop
from tillbook.quality import audits, integrity, keys, statistics
from tillbook.schema import STORED_TABLES
from tillbook.sql import load_query

CHECKS = {
    "cut_off_categories": audits.run_cut_off_categories,
    "unprofitable_products": audits.run_unprofitable_products,
    "mismatched_totals": audits.run_mismatched_totals,
    "unsuccessful_payments": audits.run_unsuccessful_payments,
    "duplicate_reviews": audits.run_duplicate_reviews,
    "unverified_reviews": audits.run_unverified_reviews,
    "misbooked_sales": audits.run_misbooked_sales,
    "status_matrix": audits.run_status_matrix,
    "premature_events": audits.run_premature_events,
    "audit_chain_breaks": audits.run_audit_chain_breaks,
    "negative_stock": audits.run_negative_stock,
    "shared_unique_values": keys.run_shared_unique_values,
    "dangling_references": keys.run_dangling_references,
    "integrity_tests": integrity.run_integrity_tests,
    "row_count_tests": integrity.run_row_count_tests,
    "category_spread_tests": integrity.run_category_spread_tests,
    "buyer_spread_test": integrity.run_buyer_spread_test,
    "top_keys": statistics.run_top_keys,
}


def read_stored_columns(shop_dir: str) -> dict[tuple[str, str], list]:
    tables = {
        table: read_stored_records(shop_dir, table.name) for table in STORED_TABLES
    }
    return {
        (table.name, column): [row[column] for row in rows]
        for table, rows in tables.items()
        for column in table.columns
    }


def format_value(value: object) -> str | None:
    if isinstance(value, datetime):
        return value.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")
    return (
        None
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


def exact_profile(shop_dir: str) -> list[tuple]:
    profile = []
    for column, values in read_stored_columns(shop_dir).items():
        distinct_values = set(values) - {None}
        min_max = format_value(min(distinct_values, default=None)), format_value(
            max(distinct_values, default=None)
        )
        profile.append(
            (*column, len(values), values.count(None), len(distinct_values), *min_max)
        )
    return profile


@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_sql(spark, any_dir, name):
    assert_matches_sql(
        CHECKS[name](spark, any_dir), any_dir, load_query("quality", name)
    )


def test_all_rule_types_are_checked_on_stored_rows(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path,
        categories=make_records(
            "id name", (1, "😀" * 100), (2, "x" * 101), (3, None), (4, "a"), (4, "b")
        ),
        products=make_records(
            "id sku stock category_id", (1, "A", 0, 1), (2, "A", -1, 9), (3, "a", 0, 1)
        ),
        customers=make_records("id", (1,)),
        sales_orders=make_records("id status", (1, "paid"), (2, "Paid")),
    )
    assert collect_multiset(
        keys.run_rule_violations(spark, shop_dir)
    ) == collect_multiset(
        [
            ("categories", 2, "length:name"),
            ("categories", 3, "required:name"),
            ("categories", 4, "unique:id"),
            ("products", 2, "unique:sku"),
            ("products", 2, "range:stock"),
            ("products", 2, "reference:category_id"),
            ("sales_orders", 2, "domain:status"),
        ]
    )


def test_custom_expectations_determine_overall_result(spark, example_dir):
    expectations = integrity.Expectations(
        6, 4, 6, 4, roots=2, categories_used_above=1, buyers_above=4
    )
    results = integrity.run_integrity_tests(spark, example_dir, expectations)
    failed = [
        (name, observed)
        for name, observed, passed in collect_tuples(results)
        if not passed
    ]
    assert sorted(failed) == [("movement_surplus", -4), ("unverified_reviews", 1)]
    assert not integrity.all_passed(results)


def test_profile_matches_python_reference(spark, any_dir):
    assert collect_multiset(
        statistics.run_profile_columns(spark, any_dir)
    ) == collect_multiset(exact_profile(any_dir))


def test_profile_handles_empty_tables_and_timestamps_in_dst_gap(spark, tmp_path):
    customers = make_records(
        "id registered_at", (1, "1969-12-31 23:59:59.000010"), (2, "2024-03-10 02:30")
    )
    shop_dir = write_shop(tmp_path, customers=customers)
    assert collect_multiset(
        statistics.run_profile_columns(spark, shop_dir)
    ) == collect_multiset(exact_profile(shop_dir))


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    columns = read_stored_columns(any_dir)
    estimates = collect_tuples(statistics.run_approx_column_distinct(spark, any_dir))
    assert len(estimates) == len(columns) == 52
    for table, column, non_null_count, estimate in estimates:
        values = [value for value in columns[table, column] if value is not None]
        assert 0 < estimate <= non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_reports_frequent_keys_and_excludes_rare_keys(spark, any_dir):
    columns = read_stored_columns(any_dir)
    results = collect_tuples(statistics.run_approx_frequent_keys(spark, any_dir))
    for column in statistics.MONITORED_KEYS:
        counts = Counter(columns[column])
        frequent_keys = {row[2]: row[3:] for row in results if row[:2] == column}
        assert {key for key, n in counts.items() if n >= 0.01 * counts.total()} <= set(
            frequent_keys
        )
        for key, (row_count, estimate) in frequent_keys.items():
            assert row_count == counts.total() and counts[key] >= 0.005 * row_count
            assert estimate == pytest.approx(counts[key], abs=0.0025 * row_count)


def test_integrity_checks_share_file_scans(spark, small_dir):
    assert (
        physical_plan(integrity.run_integrity_tests(spark, small_dir)).count("FileScan")
        == 13
    )
