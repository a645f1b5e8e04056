"""Monetary expressions. Amounts are decimals because balances are compared with exact zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def zero_amount() -> Column:
    """Return a zero literal of type `AMOUNT_TYPE`."""
    return lit(0).cast(AMOUNT_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, which sum as exactly as decimals but faster."""
    return (amount.cast(AMOUNT_TYPE) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an amount of type `AMOUNT_TYPE`."""
    return (cents.cast("decimal(18,0)") * Decimal("0.01")).cast(AMOUNT_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    if where is not None:
        amount = when(where, amount)
    return coalesce(F.sum(amount), zero_amount()).cast(TOTAL_TYPE)


def depth_below_zero(amount: Column) -> Column:
    """Return the shortfall: the absolute value of a negative amount, otherwise 0."""
    return greatest(-amount, zero_amount()).cast(TOTAL_TYPE)


def prorate_amount(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return `amount * weight / total_weight`, rounded down to the cent.

    Inputs must be non-negative and `total_weight` must be positive. Decimal division can round a
    quotient up to the next cent, so the remainder is subtracted in integer cents before dividing.
    """
    amount, weight, total_weight = (
        (c * 100).cast("decimal(30,0)") for c in (amount, weight, total_weight)
    )
    product = amount * weight
    return ((product - product % total_weight) / total_weight / 100).cast(TOTAL_TYPE)
