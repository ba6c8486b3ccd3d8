"""Exact arithmetic on monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Stored amounts have precision 10; sums and other computed amounts have precision 18.
AMOUNT = DecimalType(18, 2)

_DIVISION_OPERAND = DecimalType(30, 2)


def to_cents(amount: Column) -> Column:
    """Convert an amount with at most two decimal places to cents, as a long."""
    return (amount * F.lit(Decimal(100))).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an ``AMOUNT``."""
    return (cents * F.lit(Decimal("0.01"))).cast(AMOUNT)


def amount_sum(column: str, where: Column | None = None) -> Column:
    """Aggregate a monetary column to its exact sum, or 0 if there are no values to sum."""
    cents = to_cents(F.col(column))
    return from_cents(
        F.zeroifnull(F.sum(cents if where is None else F.when(where, cents)))
    )


def ratio(dividend: Column, divisor: Column) -> Column:
    """Divide and round once to two decimal places, half away from zero; null if the divisor is 0.

    Decimal division would cause double rounding and could turn 12.344996 into 12.35. Integer division
    truncates instead, and a quotient truncated to three places rounds the same as the exact one.
    """
    thousandths = F.call_function(
        "div",
        dividend.cast(_DIVISION_OPERAND) * 1000,
        F.when(divisor != 0, divisor.cast(_DIVISION_OPERAND)),
    )
    return (thousandths * F.lit(Decimal("0.001"))).cast(AMOUNT)


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, rounded like :func:`ratio`."""
    return ratio(part * 100, total)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or 0."""
    return percent(current - previous, previous)
