"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(38, 2)

# Sales tax rate applied to the net line amount, as an exact decimal.
TAX_RATE = Decimal("0.1")


def net_amount(qty: Column, unitprice: Column, discount: Column) -> Column:
    """qty x unit price minus the discount, which is an amount and not a rate."""
    return (qty.cast("decimal(5,0)") * unitprice - discount).cast(MONEY)


def gross_amount(qty: Column, unitprice: Column) -> Column:
    """qty x unit price, as wide as the product can get: callers sum it."""
    return qty.cast("decimal(5,0)") * unitprice


def tax_amount(net: Column) -> Column:
    """Tax on a net amount, rounded to cents with halves away from zero."""
    return F.round(net * F.lit(TAX_RATE), 2).cast(MONEY)


def floor_mean(total_cents: Column, count: Column) -> Column:
    """floor(total / count) for a sum in cents, with no intermediate rounding.

    ``avg`` of a decimal rounds its quotient, which can lift a mean just under
    a whole number up to it before the floor is taken; integer division of the
    exact cents cannot.
    """
    cents = total_cents.cast("decimal(38,0)")
    divisor = (count * F.lit(100)).cast("decimal(38,0)")
    # cents - pmod(cents, divisor) is the largest multiple of divisor not above
    # cents, so the division below is exact.
    return ((cents - F.pmod(cents, divisor)) / divisor).cast("decimal(38,0)")
