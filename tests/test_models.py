import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, collect_multiset, collect_tuples
from tests.support.shops import (
    utc_timestamp,
    make_records,
    write_shop,
    read_stored_records,
    make_records,
    write_shop,
)
from tillbook.models import demand, ratings, segments
from tillbook.sources.dataset import read_table, read_tables
from tillbook.sql import load_query


def test_predicted_ratings_beat_mean_baseline_on_holdout(spark, sample_dir):
    reviews = read_stored_records(sample_dir, "reviews")
    cutoff = ratings.DEFAULT_CUTOFF
    holdout = {
        row["id"]: row["rating"] for row in reviews if row["reviewed_at"] >= cutoff
    }
    train_mean = np.mean([row["rating"] for row in reviews if row["id"] not in holdout])
    result = ratings.run_predict_review_ratings(spark, sample_dir)
    predicted = dict(collect_tuples(result, "review_id", "predicted_rating"))

    assert predicted.keys() == holdout.keys() and all(
        1 <= value <= 5 for value in predicted.values()
    )
    error = np.linalg.norm(
        [predicted[review_id] - rating for review_id, rating in holdout.items()]
    )
    assert error <= 0.95 * np.linalg.norm(
        [train_mean - rating for rating in holdout.values()]
    )


def test_holdout_ratings_do_not_leak_into_predictions(spark, awkward_dir):
    reviews = read_table(spark, awkward_dir, "reviews")
    is_holdout = F.col("reviewed_at") >= F.lit(ratings.DEFAULT_CUTOFF)
    altered_reviews = reviews.withColumn(
        "rating", F.when(is_holdout, 1).otherwise(F.col("rating"))
    )
    predicted = ratings.predict_review_ratings(reviews)
    assert collect_multiset(
        ratings.predict_review_ratings(altered_reviews)
    ) == collect_multiset(predicted)


def test_prediction_defaults_to_scale_midpoint_without_training_data(
    spark, example_dir
):
    reviews = read_table(spark, example_dir, "reviews")
    predicted = ratings.predict_review_ratings(reviews, utc_timestamp("2020-01-01"))
    assert collect_tuples(predicted, "predicted_rating") == [(3.0,), (3.0,)]


def test_segments_are_compact(spark, sample_dir):
    result = segments.run_customer_segments(spark, sample_dir)
    assert_matches_sql(
        result.drop("segment"), sample_dir, load_query("models", "buyer_profiles")
    )

    profiles = np.array(
        collect_tuples(result, *segments.RFM_FEATURES, "segment"), dtype=float
    )
    log_features = np.log1p(profiles[:, :3])
    labels = profiles[:, 3].astype(int) - 1
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(scaled_features)), labels].sum()
        <= 0.45 * (scaled_features**2).sum()
    )


@pytest.mark.parametrize(
    "totals",
    [[7] * 4, [7] * 40 + [-3, 0, 90], [10_000] * 60 + [10_001, 10_002, 10_003, 0]],
)
def test_segment_count_matches_distinct_buyer_profiles(spark, tmp_path, totals):
    orders = make_records(
        "id customer_id total", *((n, n, total) for n, total in enumerate(totals))
    )
    result = segments.run_customer_segments(
        spark, write_shop(tmp_path, sales_orders=orders)
    )
    assignments = {
        (max(spend, 0), segment)
        for spend, segment in collect_tuples(result, "spend", "segment")
    }
    distinct_spends = sorted({max(total, 0) for total in totals}, reverse=True)
    assert assignments == {
        (spend, segment) for segment, spend in enumerate(distinct_spends, start=1)
    }


def test_forecasts_include_actual_sales_and_are_non_negative(spark, any_dir):
    result = demand.run_forecast_product_demand(spark, any_dir)
    assert_matches_sql(
        result.drop("forecast_units"), any_dir, load_query("models", "recent_demand")
    )
    assert all(
        0 <= forecast < np.inf
        for (forecast,) in collect_tuples(result, "forecast_units")
    )


def test_forecasts_beat_previous_month_baseline_without_data_leakage(spark, sample_dir):
    products, lines, orders = read_tables(
        spark, sample_dir, "products", "order_lines", "sales_orders"
    )
    result = demand.forecast_product_demand(products, lines, orders)
    _, baseline, actual, forecast = np.array(collect_tuples(result)).T
    assert np.abs(forecast - actual).sum() < np.abs(baseline - actual).sum()

    train_orders = orders.filter(
        F.col("ordered_at") < F.lit(utc_timestamp("2024-12-01"))
    )
    train_only_result = demand.forecast_product_demand(products, lines, train_orders)
    assert collect_multiset(
        train_only_result, "product_id", "forecast_units"
    ) == collect_multiset(result, "product_id", "forecast_units")


def test_forecast_uses_full_sales_history(spark, tmp_path):
    def run_forecast(historical_units: int) -> float:
        data_dir = write_shop(
            tmp_path / str(historical_units),
            products=make_records(
                "id created_at", (1, "2020-01-01"), (2, "2020-01-01")
            ),
            sales_orders=make_records(
                "id ordered_at", (1, "2021-06-01"), (2, "2024-11-05")
            ),
            order_lines=make_records(
                "id order_id product_id quantity",
                (1, 1, 1, historical_units),
                (2, 2, 2, 90),
            ),
        )
        return (
            demand.run_forecast_product_demand(spark, data_dir)
            .filter("product_id = 1")
            .first()[-1]
        )

    assert run_forecast(1) == 0 and run_forecast(5_000) > 30
