import pytest

from tests.support.compare import (
    assert_binomial_count,
    assert_matches_sql,
    assert_uniform,
    collect_multiset,
    collect_tuples,
)
from tests.support.shops import read_stored_records, make_records, write_shop
from tillbook.recipes import (
    changing,
    composing,
    expressions,
    filtering,
    grouping,
    joining,
    ordering,
)

RECIPES_WITH_SQL = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()), sql, id=name.lower()
    )
    for module in (
        changing,
        composing,
        expressions,
        filtering,
        grouping,
        joining,
        ordering,
    )
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]
ORDERED = (ordering.customer_directory, ordering.payment_mix, ordering.worst_totals)


@pytest.mark.parametrize(("recipe", "sql"), RECIPES_WITH_SQL)
def test_recipe_matches_sql(spark, any_dir, recipe, sql):
    assert_matches_sql(recipe(spark, any_dir), any_dir, sql, ordered=recipe in ORDERED)


def test_order_sample_is_subset_with_expected_fraction(spark, sample_dir):
    orders = collect_multiset(filtering.all_orders(spark, sample_dir))
    sample = collect_multiset(filtering.order_sample(spark, sample_dir))
    assert sample <= orders
    assert_binomial_count(sample.total(), orders.total(), 0.35)


def test_giveaway_samples_one_product_uniformly_per_customer(spark, sample_dir):
    product_ids = sorted(
        product["id"] for product in read_stored_records(sample_dir, "products")
    )
    assignments = collect_tuples(
        joining.giveaway_draw(spark, sample_dir), "customer_id", "product_id"
    )
    assert sorted(customer for customer, _ in assignments) == sorted(
        customer["id"] for customer in read_stored_records(sample_dir, "customers")
    )
    quintiles = [
        5 * product_ids.index(product) // len(product_ids) for _, product in assignments
    ]
    assert_uniform(quintiles, range(5))


def test_experiment_groups_are_uniform_and_deterministic(spark, sample_dir):
    groups = collect_tuples(expressions.experiment_groups(spark, sample_dir))
    assert_uniform([int(random_value * 10) for _, random_value, _ in groups], range(10))
    assert collect_multiset(
        expressions.experiment_groups(spark, sample_dir)
    ) == collect_multiset(groups)


def test_invalid_status_is_flagged_or_raises_in_strict_mode(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path, sales_orders=make_records("id status", (1, "paid"), (2, "Paid"))
    )
    flagged = expressions.orders_for_bookkeeping(spark, shop_dir)
    assert collect_multiset(flagged, "status", "is_stray_status") == collect_multiset(
        [("paid", False), ("Paid", True)]
    )
    with pytest.raises(Exception, match="not one of pending.*: Paid"):
        expressions.orders_for_bookkeeping(spark, shop_dir, strict=True).collect()
