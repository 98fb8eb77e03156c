"""Decimal expressions for monetary amounts, exact to the cent. Arguments are column names or Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(amount: str) -> Column:
    """Cast ``amount`` to ``MONEY``, the type of all computed amounts, rounding half up to cents."""
    return F.expr(f"CAST({amount} AS {MONEY})")


def sum_money(amount: str) -> Column:
    """Sum ``amount`` over a group, returning 0 if there are no non-null values."""
    return money(f"coalesce(sum({amount}), 0)")


def discounted(gross: str, pct: str) -> Column:
    """Apply a ``pct`` per cent discount to ``gross``, using exact arithmetic and rounding once."""
    return money(f"{gross} * (100 - {pct}) * 0.01")


def discounted_single_precision(gross: str, pct: str) -> Column:
    """Apply a ``pct`` per cent discount to ``gross``, using a 32-bit float factor to match legacy bills.

    The result can be off by a cent: 5% off 37.50 gives 35.62 here and 35.63 with exact arithmetic.
    """
    factor = f"double(float((100 - {pct}) / 100D))"
    return money(f"CAST(double({gross}) * {factor} AS decimal(38,10))")
