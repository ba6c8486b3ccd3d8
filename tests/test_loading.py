import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_sql, collect_multiset, collect_tuples
from tests.support.shops import make_records, make_example_shop, write_shop
from tillbook import Dataset
from tillbook.operators.constraints import ConstraintViolation
from tillbook.plans import load
from tillbook.sql import load_query


def test_load_matches_reference_sql(spark, any_dir, output_dir):
    summary = load.load_shop(spark, any_dir, output_dir)
    assert_matches_sql(summary, any_dir, load_query("plans", "load_shop"))


def test_quarantine_cascades_and_second_load_finds_no_violations(
    spark, tmp_path, output_dir
):
    shop = make_example_shop()
    shop["customers"][0]["name"] = "x" * 151
    load.load_shop(spark, write_shop(tmp_path / "raw", **shop), output_dir)

    loaded = Dataset.open(spark, output_dir)
    assert collect_tuples(loaded["customers_quarantine"], "id", "broken_rules") == [
        (1, ["length:name"])
    ]
    quarantined_lines = loaded["order_lines_quarantine"]
    assert collect_tuples(quarantined_lines, "id", "broken_rules") == [
        (1, ["reference:order_id"])
    ]
    assert set(collect_tuples(loaded["stock_movements"], "order_id")) == {(None,)}

    reload_summary = collect_tuples(load.load_shop(spark, output_dir, output_dir))
    assert ("sales_orders", 4, 4, 0, 0) in reload_summary
    assert {row[3:] for row in reload_summary} == {(0, 0)}


def test_rows_with_null_or_duplicate_ids_are_quarantined(spark, tmp_path, output_dir):
    customers = make_records("id email", (None, "a"), (2, "b"), (2, "c"), (3, "d"))
    summary = load.load_shop(
        spark, write_shop(tmp_path / "raw", customers=customers), output_dir
    )
    assert ("customers", 4, 1, 3, 0) in collect_tuples(summary)


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda table: table.drop_columns("rating"), "rating is missing"),
        (
            lambda table: table.set_column(3, "rating", pa.array([5.0, 2.0])),
            "rating is double",
        ),
    ],
)
def test_schema_mismatch_in_one_file_fails_load_and_keeps_current_version(
    spark, example_dir, tmp_path, output_dir, damage, message
):
    Dataset.open(spark, example_dir).draft(output_dir).publish()
    raw_dir = write_shop(tmp_path / "raw", **make_example_shop())
    part_file = f"{raw_dir}/reviews.parquet/part-0000.parquet"
    pq.write_table(damage(pq.read_table(part_file)), part_file.replace("0000", "0001"))

    with pytest.raises(load.SchemaMismatchError, match=message):
        load.load_shop(spark, raw_dir, output_dir)
    assert Dataset.open(spark, output_dir).version == 1


def test_load_rejects_wider_column_type(spark, tmp_path, output_dir):
    raw_dir = write_shop(tmp_path / "raw", **make_example_shop())
    part_file = f"{raw_dir}/sales_orders.parquet/part-0000.parquet"
    orders = pq.read_table(part_file)
    pq.write_table(
        orders.set_column(3, "total", orders["total"].cast(pa.decimal128(18, 2))),
        part_file,
    )
    with pytest.raises(load.SchemaMismatchError, match=r"total is decimal\(18,2\)"):
        load.load_shop(spark, raw_dir, output_dir)


def test_reset_customers_matches_reference_sql(spark, any_dir, output_dir):
    row_counts = load.restart_customers(spark, any_dir, output_dir)
    assert_matches_sql(row_counts, any_dir, load_query("plans", "restart_customers"))


def test_reset_customers_reassigns_ids_and_truncates_dependent_tables(spark, tmp_path):
    customers = make_records(
        "id email registered_at",
        (5, "a", "2024-03-01"),
        (6, "b", "2024-02-01"),
        (9, "a", "2024-01-01"),
    )
    data_dir = write_shop(tmp_path, **make_example_shop() | {"customers": customers})
    row_counts = load.restart_customers(spark, data_dir, data_dir).filter(
        "row_count > 0"
    )
    assert dict(collect_tuples(row_counts)) == {
        "categories": 4,
        "products": 4,
        "customers": 2,
    }
    assert collect_multiset(
        Dataset.open(spark, data_dir)["customers"], "id", "email"
    ) == collect_multiset([(1, "a"), (2, "b")])


def test_reload_with_constraint_violation_publishes_nothing(
    spark, example_dir, output_dir
):
    shop = Dataset.open(spark, example_dir)
    duplicated_products = shop["products"].union(shop["products"])
    with pytest.raises(ConstraintViolation, match="unique:id"):
        load.reload_tables(shop, {"products": duplicated_products}, output_dir)
    assert Dataset.open(spark, output_dir).version == 0
