"""Shared column expressions for business metrics and rules."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.money import from_cents, to_cents


def line_cents() -> Column:
    """Return the line total in cents, using the price charged rather than the current price.

    Integer cents are as exact as decimals and about twice as fast to sum.
    """
    return F.col("quantity") * to_cents(F.col("unit_price"))


def revenue() -> Column:
    """Sum the line totals in a group of order lines."""
    return from_cents(F.sum(line_cents()))


def not_cancelled() -> Column:
    """Return whether an order counts as a sale. Pending orders are included."""
    return F.col("status") != "cancelled"


def is_inbound() -> Column:
    return F.col("kind") == "in"


def stock_change() -> Column:
    """Return a movement's signed quantity: 'in' adds stock and every other kind subtracts it."""
    quantity = F.col("quantity").cast("long")
    return F.when(is_inbound(), quantity).otherwise(-quantity)


def sum_quantity_where(condition: Column) -> Column:
    """Sum the quantity of the rows matching ``condition``, or return 0 if none match."""
    return F.sum(F.when(condition, F.col("quantity")).otherwise(0))


def domain_sort_keys(column: str, domain: Sequence[str]) -> list[Column]:
    """Return sort keys: domain values in declared order, then unknown values by code point."""
    position = F.array_position(F.lit(list(domain)), F.col(column))
    return [
        F.when(position > 0, position).asc_nulls_last(),
        F.col(column).asc_nulls_last(),
    ]
