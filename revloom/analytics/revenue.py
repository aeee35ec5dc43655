"""Revenue reports by day, channel and currency, plus restatements and refund matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.dates import week_start
from revloom.functions.money import (
    REPORTING_CURRENCY,
    TOTAL,
    to_euros,
    safe_divide,
    to_cents,
    total,
    sum_or_zero,
)
from revloom.models.acquisition import daily_spend
from revloom.models.currency import (
    convert_to_euros,
    cross_rates,
    euro_rates,
    is_euro_rate,
    is_purchase,
    is_refund,
    is_purchase_or_refund,
)
from revloom.models.revenue import gross_amount, net_amount
from revloom.models.users import with_signup_channel
from revloom.operators.calendar import side_by_side, cumulative_window
from revloom.operators.joins import salted_join
from revloom.period import DateWindow
from revloom.sources.scratch import materialize, materialize_with_count


def daily_kpi_summary(
    active_users: DataFrame, amounts: DataFrame, spend: DataFrame, window: DateWindow
) -> DataFrame:
    """Summarize activity, buyers, revenue and marketing spend for each day in the window, filling gaps with 0."""
    activity = active_users.groupBy("event_date").agg(
        F.count("*").alias("active_users"), F.sum("is_new_user").alias("new_users")
    )
    revenue = amounts.groupBy("event_date").agg(
        F.count_distinct(F.when(is_purchase(), F.col("user_id"))).alias("paying_users"),
        total(gross_amount()).alias("gross_revenue"),
        total(net_amount()).alias("net_revenue"),
    )
    costs = (
        daily_spend(spend)
        .groupBy("event_date")
        .agg(total(to_cents("spend")).alias("spend"))
    )
    daily_metrics = side_by_side(window, activity, revenue, costs).fillna(0)
    return daily_metrics.withColumns(
        {
            "revenue_per_active_user": safe_divide("net_revenue", "active_users"),
            "blended_cac": safe_divide("spend", "new_users"),
            "net_revenue_to_date": F.sum("net_revenue")
            .over(cumulative_window("event_date"))
            .cast(TOTAL),
        }
    )


def revenue_rollup(amounts: DataFrame, events: DataFrame) -> DataFrame:
    """Roll up purchases, refunds and distinct buyers by week, signup channel and currency, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by.
    """
    user_totals = amounts.groupBy(
        "user_id", week_start("event_date").alias("week_start"), "currency"
    ).agg(
        F.count_if(is_purchase()).alias("purchases"),
        F.count_if(is_refund()).alias("refunds"),
        F.sum(gross_amount()).alias("gross_revenue"),
        F.sum(F.when(is_refund(), F.col("amount_in_euros"))).alias("refunded"),
        F.count_if(F.col("amount_in_euros").isNull()).alias("unconverted"),
    )
    dimensions = ["week_start", "channel", "currency"]
    return (
        with_signup_channel(user_totals, events)
        .rollup(*dimensions)
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("refunds").alias("refunds"),
            F.count_distinct(F.when(F.col("purchases") > 0, F.col("user_id"))).alias(
                "buyers"
            ),
            sum_or_zero("gross_revenue").alias("gross_revenue"),
            sum_or_zero("refunded").alias("refunded"),
            F.sum("unconverted").alias("unconverted"),
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        )
        .select(
            "depth",
            *dimensions,
            "purchases",
            "refunds",
            "buyers",
            "gross_revenue",
            "refunded",
            "unconverted",
        )
    )


def restate_revenue(amounts: DataFrame, rate_updates: DataFrame) -> DataFrame:
    """Return revenue deltas for the days and currencies whose euro amounts change under updated exchange rates.

    ``rate_updates`` contains staged rates with a ``file_id``. For each rate, the latest file takes precedence.
    """
    latest_rates = (
        rate_updates.filter(is_euro_rate())
        .groupBy(
            F.col("from_currency").alias("currency"),
            F.col("rate_date").alias("event_date"),
        )
        .agg(F.max(F.struct("file_id", "rate"))["rate"].alias("new_rate"))
    )
    revalued = amounts.join(latest_rates, ["event_date", "currency"]).withColumns(
        {
            "new_amount": to_euros("amount", "new_rate"),
            "new_tax": to_euros("tax", "new_rate"),
        }
    )
    is_unchanged = F.col("new_amount").eqNullSafe(F.col("amount_in_euros")) & F.col(
        "new_tax"
    ).eqNullSafe(F.col("tax_in_euros"))

    def compute_delta(new: Column, old: Column) -> Column:
        return (sum_or_zero(new) - sum_or_zero(old)).cast(TOTAL)

    return (
        revalued.filter(~is_unchanged)
        .groupBy("event_date", "currency")
        .agg(
            F.max("rate").alias("old_rate"),
            F.max("new_rate").alias("new_rate"),
            F.count("*").alias("changed_events"),
            compute_delta(gross_amount("new_amount"), gross_amount()).alias(
                "gross_change"
            ),
            compute_delta(net_amount("new_amount", "new_tax"), net_amount()).alias(
                "net_change"
            ),
        )
    )


def revenue_without_rate(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Report the revenue omitted from the models for each day and currency with no euro exchange rate.

    Revenue is converted using a cross rate, and is null if no cross rate is available.
    """
    unconverted = amounts.filter(
        F.col("rate").isNull() & (F.col("currency") != REPORTING_CURRENCY)
    )
    return (
        convert_to_euros(unconverted.drop("rate"), cross_rates(rates))
        .groupBy("event_date", "currency", "via", F.col("rate").alias("cross_rate"))
        .agg(
            F.count("*").alias("events"),
            total(gross_amount()).alias("gross_revenue"),
            total(net_amount()).alias("net_revenue"),
        )
    )


def match_refunds(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Match each refund to the purchase it references and record the match status in ``outcome``.

    If several purchases share an id, prefer the same user's, then the earliest. Purchases are
    deduplicated per id and per (id, user) before joining, so each refund has at most two candidates.
    """
    transactions = convert_to_euros(
        events.filter(is_purchase_or_refund()), euro_rates(rates)
    )
    referenced_id = F.nullif(F.col("refers_to_event_id"), F.lit("")).alias(
        "purchase_id"
    )
    refund_cols = [
        "event_id",
        "user_id",
        "o_ts",
        "refers_to_event_id",
        "amount_in_euros",
    ]
    refunds, refund_count = materialize_with_count(
        transactions.filter(is_refund()).select(*refund_cols, referenced_id), "refunds"
    )

    purchases_by_user = materialize(
        transactions.filter(is_purchase())
        .groupBy(F.col("event_id").alias("purchase_id"), "user_id")
        .agg(F.min(F.struct("o_ts", "user_id", "amount_in_euros")).alias("own")),
        "purchases",
    )
    purchases_by_id = purchases_by_user.groupBy("purchase_id").agg(
        F.min("own").alias("earliest")
    )

    with_user_match = salted_join(
        refunds, purchases_by_user, ["purchase_id", "user_id"], "left", refund_count
    )
    best_match = F.coalesce("own", "earliest")
    matched = materialize(
        salted_join(
            with_user_match, purchases_by_id, ["purchase_id"], "left", refund_count
        ).select(
            *refunds.columns,
            best_match["user_id"].alias("purchase_user_id"),
            best_match["o_ts"].alias("purchase_ts"),
            best_match["amount_in_euros"].alias("purchase_in_euros"),
        ),
        "matches",
    )
    purchase_key = ["purchase_id", "purchase_user_id", "purchase_ts"]
    refunds_per_purchase = matched.groupBy(*purchase_key).agg(
        F.count("*").alias("refunds_of_purchase")
    )
    outcome = (
        F.when(F.col("purchase_id").isNull(), "no_reference")
        .when(F.col("purchase_ts").isNull(), "no_purchase")
        .when(F.col("purchase_user_id") != F.col("user_id"), "other_user")
        .when(F.col("o_ts") < F.col("purchase_ts"), "before_purchase")
        .otherwise("matched")
    )
    return salted_join(
        matched, refunds_per_purchase, purchase_key, "left", refund_count
    ).select(
        *refund_cols,
        outcome.alias("outcome"),
        "purchase_user_id",
        "purchase_ts",
        "purchase_in_euros",
        "refunds_of_purchase",
    )


def activity_by_fields(
    events: DataFrame, amounts: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Aggregate event count, distinct users and gross revenue by day and ``fields``, including null groups."""
    group_cols = ("event_date", *fields)
    purchases = amounts.select(*group_cols, "user_id", gross_amount().alias("paid"))
    combined = events.select(
        *group_cols, "user_id", F.lit(1).alias("event")
    ).unionByName(purchases, allowMissingColumns=True)
    return combined.groupBy(*group_cols).agg(
        F.count("event").alias("event_count"),
        F.count_distinct("user_id").alias("active_users"),
        sum_or_zero("paid").alias("gross_revenue"),
    )
