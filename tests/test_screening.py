import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    collect_multiset,
    physical_plan,
    count_shuffled_rows,
    collect_tuples,
)
from tests.support.shops import make_records, make_example_shop, write_shop
from tillbook import Dataset
from tillbook.operators.constraints import ConstraintViolation
from tillbook.operators.mutation import insert_missing_rows, insert_rows
from tillbook.operators.screening import bloom_filters, null_safe_semi_join
from tillbook.schema import CUSTOMERS, REVIEWS
from tillbook.sources.literal import create_literal_df
from tillbook.sources.scratch import materialize


@pytest.mark.parametrize("keys", [["email"], ["product", "buyer"]])
def test_bloom_filter_reduces_shuffle_and_preserves_exact_matches(
    spark, no_broadcasts, keys
):
    columns = [
        "id",
        "concat('a', id) AS email",
        "id % 500 AS product",
        "id DIV 500 AS buyer",
    ]
    target_df = materialize(spark.range(200_000).selectExpr(*columns))
    lookup_df = materialize(spark.range(0, 400_000, 199).selectExpr(*columns))
    with bloom_filters(spark, lookup_df.count()):
        matched_df = null_safe_semi_join(target_df, lookup_df, keys)
        assert sorted(row.id for row in matched_df.collect()) == list(
            range(0, 200_000, 199)
        )
    assert "might_contain" in physical_plan(matched_df)
    assert 3_000 < count_shuffled_rows(matched_df) < 7_000


def test_insert_rejects_unique_key_conflict_without_broadcast(
    spark, example_dir, output_dir, no_broadcasts
):
    draft = Dataset.open(spark, example_dir).draft(output_dir)
    schema = "product_id int, customer_id int, rating int"
    df = create_literal_df(spark, [(1, 6, 3), (1, 1, 3)], schema)
    with pytest.raises(
        ConstraintViolation, match=r"break unique:product_customer \(1 rows\)$"
    ):
        insert_rows(draft, REVIEWS, df, ["customer_id"])
    inserted_df = insert_rows(
        draft, REVIEWS, df.filter("customer_id = 6"), ["customer_id"]
    )
    assert collect_tuples(inserted_df, "id") == [(3,)]


def test_inserts_missing_keys_once_and_reuses_existing_rows(spark, tmp_path):
    # The email addresses are synthetic test data.
    existing_rows = make_records(
        "id email", (4, "a@shop.example"), (2, "a@shop.example")
    )
    shop_dir = write_shop(
        tmp_path, **make_example_shop() | {"customers": existing_rows}
    )
    draft = Dataset.open(spark, shop_dir).draft(shop_dir)
    incoming_rows = [
        (n, f"{name}@shop.example", str(n)) for n, name in enumerate("cabc")
    ]
    df = create_literal_df(spark, incoming_rows, "seq int, email string, name string")
    result = insert_missing_rows(draft, CUSTOMERS, df, ["seq"])
    assert collect_multiset(
        result.withColumn("email", F.left("email", F.lit(1)))
    ) == collect_multiset([("a", 2, False), ("c", 5, True), ("b", 6, True)])
    assert collect_multiset(
        draft["customers"].filter("id > 4"), "id", "name"
    ) == collect_multiset([(5, "0"), (6, "2")])
