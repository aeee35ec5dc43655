"""Exact monetary arithmetic: amounts are cast to decimals before they are multiplied or added.

Rounding is HALF_UP (ties away from zero), and values that overflow their type become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTING_CURRENCY = "EUR"

AMOUNT = "decimal(12,2)"
RATE = "decimal(12,6)"
TOTAL = "decimal(18,2)"


def to_cents(column: str) -> Column:
    return F.col(column).try_cast(AMOUNT)


def to_euros(
    amount_col: str, rate_col: str = "rate", currency_col: str = "currency"
) -> Column:
    """Convert an amount to euros. EUR amounts skip conversion; others become null if the rate is missing."""
    converted = (to_cents(amount_col) * F.col(rate_col).try_cast(RATE)).try_cast(AMOUNT)
    return F.when(
        F.col(currency_col) == REPORTING_CURRENCY, to_cents(amount_col)
    ).otherwise(converted)


def coalesce_zero(amount: str | Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def total(amount: str | Column) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: str | Column) -> Column:
    return coalesce_zero(F.sum(amount))


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    dividend, divisor = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
