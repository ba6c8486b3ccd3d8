"""Monthly unit demand forecast per product.

Most products sell too rarely to estimate their own trend or seasonality, so both are estimated at
the shop level. A product's expected sales are its exponentially weighted share of the shop's units
multiplied by the shop-level forecast. Low counts are right-skewed and usually fall below their
mean, so a margin is subtracted from the expected value. The margin is chosen to minimize absolute
error in a backtest on the previous month.
"""

import json
from collections import Counter
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import month_diff, utc_day
from tillbook.functions.terms import sum_quantity_where
from tillbook.reports.sales import products_with_join_key, get_non_cancelled_lines
from tillbook.sources.dataset import read_tables
from tillbook.sources.scratch import materialize

DEFAULT_MONTH = date(2024, 12, 1)

_MONTHLY_DECAY = 0.9
_GROWTH_MONTHS = 3
_MARGINS = (0.0, 0.25, 0.5, 0.75, 1.0, 1.5, 2.0)


def forecast_product_demand(
    products: DataFrame,
    order_lines: DataFrame,
    orders: DataFrame,
    month: date = DEFAULT_MONTH,
) -> DataFrame:
    """Return forecast, actual and previous-month units for the month starting on ``month``.

    Includes only products created before that month and trains only on earlier sales.
    """
    dated_orders = orders.withColumn(
        "ago", month_diff(F.lit(month), utc_day("ordered_at"))
    )
    grouped_sales = get_non_cancelled_lines(
        order_lines, dated_orders.filter(F.col("ago") >= 0)
    ).groupBy("product_id", "ago")
    monthly_sales = materialize(grouped_sales.agg(F.sum("quantity").alias("quantity")))
    shop_units = Counter(
        dict(monthly_sales.filter("ago > 0").groupBy("ago").sum("quantity").collect())
    )
    history = materialize(_sales_history(products, monthly_sales, month))

    backtest = history.filter(F.col("age") > 1).withColumn(
        "expected", _expected_units(shop_units, 1)
    )
    errors = [
        F.abs(_forecast_units(margin) - F.col("previous_units")) for margin in _MARGINS
    ]
    total_errors = backtest.agg(
        *(F.zeroifnull(F.sum(error)) for error in errors)
    ).first()
    _, best_margin = min(zip(total_errors, _MARGINS))

    forecast = _forecast_units(best_margin).alias("forecast_units")
    return history.withColumn("expected", _expected_units(shop_units, 0)).select(
        "product_id", "previous_units", "actual_units", forecast
    )


def run_forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one month of unit sales per product for restock planning."""
    return forecast_product_demand(
        *read_tables(spark, data_dir, "products", "order_lines", "sales_orders")
    )


def _sales_history(
    products: DataFrame, monthly_sales: DataFrame, month: date
) -> DataFrame:
    """Return each product's ``age`` in months, last two months' units and decayed sales totals."""
    months_ago = F.col("ago")

    def decayed_sum(target: int) -> Column:
        """Sum decay-weighted units as decimals so the result is independent of row order."""
        weighted = F.col("quantity") * F.pow(_MONTHLY_DECAY, months_ago - target)
        total = F.sum(F.when(months_ago > target, weighted.cast("decimal(28,12)")))
        return total.cast("double").alias(f"decayed_{target}")

    units = monthly_sales.groupBy("product_id").agg(
        sum_quantity_where(months_ago == 1).alias("previous_units"),
        sum_quantity_where(months_ago == 0).alias("actual_units"),
        decayed_sum(0),
        decayed_sum(1),
    )
    return (
        products_with_join_key(products)
        .filter(utc_day("created_at") < F.lit(month))
        .select(
            "product_id",
            F.months_between(F.lit(month), utc_day("created_at")).alias("age"),
        )
        .join(units, "product_id", "left")
        .fillna(0)
    )


def _forecast_units(margin: float) -> Column:
    return F.greatest(F.round(F.col("expected") - margin), F.lit(0.0))


def _expected_units(shop_units: Mapping[int, int], target: int) -> Column:
    """Estimate a product's expected units ``target`` months ago, using only earlier months."""
    lags = range(1, max(shop_units, default=0) + 2)
    weighted = [
        shop_units[lag] * _MONTHLY_DECAY ** (lag - target) if lag > target else 0
        for lag in lags
    ]
    # Sum the shop's decayed units over the product's lifetime, prorating its first month.
    cumulative = F.from_json(
        F.lit(json.dumps([0, *accumulate(weighted)])), "array<double>"
    )
    full_months = F.least(F.floor("age"), F.lit(len(weighted) - 1)).cast("int")
    shop_total = cumulative[full_months] + (F.col("age") - full_months) * (
        cumulative[full_months + 1] - cumulative[full_months]
    )
    product_total = F.col(f"decayed_{target}")
    # Divide by at least a week of shop sales so one early sale can't inflate a new product's share.
    share = product_total / F.greatest(
        shop_total, F.lit(max(shop_units[target + 1] / 4, 1.0))
    )
    return share * _shop_forecast(shop_units, target)


def _shop_forecast(shop_units: Mapping[int, int], target: int) -> float:
    """Forecast shop units as the same month last year scaled by year-over-year growth.

    Falls back to the previous month's units if any prior-year comparison month has no sales.
    """
    recent_lags = range(target + 1, target + 1 + _GROWTH_MONTHS)
    prior_year_units = [shop_units[lag + 12] for lag in recent_lags]
    if not all(prior_year_units):
        return float(shop_units[target + 1])
    return (
        shop_units[target + 12]
        * sum(shop_units[lag] for lag in recent_lags)
        / sum(prior_year_units)
    )
