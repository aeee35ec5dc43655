"""Daily revenue, and the gross, net and lifetime value amounts of purchases and refunds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.money import total
from revloom.models.currency import is_purchase, is_refund


def gross_amount(amount_col: str = "amount_in_euros") -> Column:
    """Return the purchase amount including tax, or null for other event types."""
    return F.when(is_purchase(), F.col(amount_col))


def net_amount(
    amount_col: str = "amount_in_euros", tax_col: str = "tax_in_euros"
) -> Column:
    """Return the purchase amount net of tax, or the negated refund amount. Null for purchases with unknown tax."""
    return F.when(is_purchase(), F.col(amount_col) - F.col(tax_col)).when(
        is_refund(), -F.col(amount_col)
    )


def lifetime_amount() -> Column:
    """What a row adds to its user's lifetime value: as net revenue, but unknown tax counts as 0."""
    return F.coalesce(net_amount(), gross_amount(), F.lit(0))


def daily_revenue_gross(amounts: DataFrame) -> DataFrame:
    """Sum daily purchases in euros, before deducting tax and refunds."""
    return (
        amounts.filter(is_purchase())
        .groupBy("event_date")
        .agg(total("amount_in_euros").alias("gross_revenue"))
    )


def daily_revenue_net(
    amounts: DataFrame, unknown_tax_is_zero: bool = False
) -> DataFrame:
    """Sum daily purchases in euros, net of tax and that day's refunds.

    Purchases with unknown tax are excluded, or counted in full if ``unknown_tax_is_zero`` is set.
    """
    net = (
        F.coalesce(net_amount(), gross_amount())
        if unknown_tax_is_zero
        else net_amount()
    )
    daily_revenue = amounts.groupBy("event_date").agg(total(net).alias("net_revenue"))
    return daily_revenue.select(
        F.col("event_date").alias("date_day"), "net_revenue", "event_date"
    )
