"""Subscription reports: MRR, status history, retention, trial conversion, survival and overlaps."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import DAY, explode_date_range, week_start
from revloom.functions.money import (
    TOTAL,
    to_euros,
    coalesce_zero,
    safe_divide,
    to_cents,
    total,
    sum_or_zero,
)
from revloom.models.currency import is_purchase, last_known_rates
from revloom.models.subscriptions import (
    SUBSCRIPTION_KEY,
    current_records,
    active_intervals,
)
from revloom.operators.calendar import forward_fill, cumulative_window
from revloom.operators.dedupe import keep_first_per_key
from revloom.operators.joins import ROWS_PER_SALT, salted_join, split_hot_keys
from revloom.operators.ordered import (
    next_non_null,
    previous_non_null,
    running_sum,
    with_window_measures,
    time_slice,
)
from revloom.period import DateWindow
from revloom.sources.scratch import materialize_with_count

# A change in any of these columns creates a new subscription version.
TRACKED_COLUMNS = ("status", "plan_id", "price", "currency", "start_date", "end_date")

# Customer MRR is tracked per user and currency because it uses unconverted prices.
CUSTOMER_KEY = ("user_id", "currency")


def status_history(
    subscriptions: DataFrame, hot_key_threshold: int = ROWS_PER_SALT
) -> DataFrame:
    """Build the SCD Type 2 history of each subscription, with a numbered version per change in tracked columns.

    Only subscriptions with more than ``hot_key_threshold`` records are time-sliced; results are unaffected.
    """
    records = keep_first_per_key(
        subscriptions, (*SUBSCRIPTION_KEY, "created_at"), ["status"]
    ).select(*SUBSCRIPTION_KEY, "created_at", F.struct(*TRACKED_COLUMNS).alias("terms"))
    regular_records, hot_records = split_hot_keys(
        records, SUBSCRIPTION_KEY, hot_key_threshold
    )
    return _build_scd2_versions(regular_records, None).union(
        _build_scd2_versions(hot_records, time_slice("created_at"))
    )


def _build_scd2_versions(records: DataFrame, slice_by: Column | None) -> DataFrame:
    window_args = (SUBSCRIPTION_KEY, ["created_at"], slice_by)
    changes = with_window_measures(
        records, *window_args, before=previous_non_null("terms")
    ).filter(~F.col("terms").eqNullSafe(F.col("before")))
    versions = with_window_measures(
        changes.drop("before"),
        *window_args,
        number=running_sum(F.lit(1)),
        valid_to=next_non_null("created_at"),
    )
    return versions.select(
        *SUBSCRIPTION_KEY,
        F.col("number").cast("int").alias("version_number"),
        "terms.*",
        F.col("created_at").alias("valid_from"),
        "valid_to",
    )


def mrr_by_plan_in_euros(
    subscriptions: DataFrame, rates: DataFrame, calendar: DateWindow
) -> DataFrame:
    """Compute active subscriptions and MRR in euros per day and plan, using the last known exchange rates.

    Subscriptions with the same date range and price are aggregated before exploding to daily rows,
    so the row count scales with the number of prices rather than subscribers.
    """
    currency = F.nullif(F.col("currency"), F.lit("")).alias("currency")
    grouped_intervals = active_intervals(subscriptions, calendar.last).groupBy(
        "plan_id", currency, "price", "runs_from", "runs_to"
    )
    active_dates = explode_date_range(
        F.greatest("runs_from", F.lit(calendar.first)), F.col("runs_to")
    )
    daily_prices = (
        grouped_intervals.count()
        .withColumn("event_date", active_dates)
        .join(last_known_rates(rates, calendar), ["currency", "event_date"], "left")
        .withColumn("euros", to_euros("price"))
    )
    return daily_prices.groupBy(F.col("event_date").alias("date_day"), "plan_id").agg(
        F.sum("count").alias("subscriptions"),
        sum_or_zero(F.col("euros") * F.col("count")).alias("mrr_in_euros"),
        F.sum(F.when(F.col("euros").isNull(), F.col("count")).otherwise(0)).alias(
            "unconverted"
        ),
    )


def customer_mrr(subscriptions: DataFrame, as_of_date: date) -> DataFrame:
    """Return one row per user, currency and ``day`` on which a paid subscription becomes active or inactive.

    ``change`` is the MRR delta on that day and ``mrr`` is the resulting balance. The cost scales
    with the number of changes rather than subscriptions times days.
    """
    paid_intervals = (
        active_intervals(subscriptions, as_of_date)
        .withColumn("price", to_cents("price"))
        .filter(F.col("price") > 0)
    )
    deltas = F.array(
        F.struct(F.col("runs_from").alias("day"), F.col("price").alias("change")),
        F.struct(
            F.date_add("runs_to", 1).alias("day"), (-F.col("price")).alias("change")
        ),
    )
    return (
        paid_intervals.select(*CUSTOMER_KEY, F.inline(deltas))
        .filter(F.col("day") <= as_of_date)
        .groupBy(*CUSTOMER_KEY, "day")
        .agg(total("change").alias("change"))
        .withColumn(
            "mrr",
            F.sum("change").over(cumulative_window("day", *CUSTOMER_KEY)).cast(TOTAL),
        )
    )


def mrr_movements(subscriptions: DataFrame, calendar: DateWindow) -> DataFrame:
    """Break down daily MRR changes per currency into new, reactivation, expansion, contraction and churn."""
    is_returning = F.count("*").over(cumulative_window("day", *CUSTOMER_KEY)) > 1
    customer_changes = customer_mrr(subscriptions, calendar.last).withColumn(
        "returning", is_returning
    )

    change = F.col("change")
    from_zero = F.col("mrr") == F.col("change")
    to_zero = F.col("mrr") == 0
    movement_conditions = {
        "new_mrr": (change > 0) & from_zero & ~F.col("returning"),
        "reactivated_mrr": (change > 0) & from_zero & F.col("returning"),
        "expansion_mrr": (change > 0) & ~from_zero,
        "contraction_mrr": (change < 0) & ~to_zero,
        "churned_mrr": (change < 0) & to_zero,
    }
    movement_aggs = (
        total(F.when(condition, F.abs(change))).alias(name)
        for name, condition in movement_conditions.items()
    )
    movements = customer_changes.groupBy("currency", "day").agg(
        total("change").alias("change"), *movement_aggs
    )
    balances = movements.withColumn(
        "closing_mrr",
        F.sum("change").over(cumulative_window("day", "currency")).cast(TOTAL),
    )

    def zero_if_forward_filled(name: str) -> Column:
        return coalesce_zero(F.when(F.col("date_day") == F.col("day"), F.col(name)))

    daily_mrr = forward_fill(
        balances, ["currency"], "day", calendar, "date_day"
    ).select(
        "date_day",
        "currency",
        (F.col("closing_mrr") - zero_if_forward_filled("change"))
        .cast(TOTAL)
        .alias("opening_mrr"),
        *(zero_if_forward_filled(name).alias(name) for name in movement_conditions),
        "closing_mrr",
    )
    return daily_mrr.filter((F.col("opening_mrr") > 0) | (F.col("closing_mrr") > 0))


def revenue_retention(subscriptions: DataFrame, calendar: DateWindow) -> DataFrame:
    """Compute daily net and gross revenue retention for each weekly acquisition cohort.

    A customer is a (user, currency) pair, acquired on their first paying day. Net retention includes
    expansion. Gross retention caps each customer at their starting MRR, so it never exceeds 1.
    """
    customer_window = cumulative_window("day", *CUSTOMER_KEY)
    customers = customer_mrr(subscriptions, calendar.last).withColumns(
        {
            "won_on": F.first("day").over(customer_window),
            "start": F.first("mrr").over(customer_window),
        }
    )
    mrr_after = F.col("mrr")
    mrr_before = F.col("mrr") - F.col("change")
    is_acquisition_day = F.col("day") == F.col("won_on")
    deltas = {
        "customers": is_acquisition_day.cast("int"),
        "paying_customers": (mrr_after > 0).cast("int") - (mrr_before > 0).cast("int"),
        "starting_mrr": coalesce_zero(F.when(is_acquisition_day, mrr_after)),
        "mrr": F.col("change"),
        "retained_mrr": F.least(mrr_after, "start") - F.least(mrr_before, "start"),
    }
    cohort_key = ["cohort_week", "currency"]
    running_totals = (
        customers.groupBy(week_start("won_on").alias("cohort_week"), "currency", "day")
        .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window("day", *cohort_key))
                for name in deltas
            }
        )
    )
    return forward_fill(running_totals, cohort_key, "day", calendar, "date_day").select(
        *cohort_key,
        "date_day",
        "customers",
        "paying_customers",
        *(F.col(name).cast(TOTAL) for name in ("starting_mrr", "mrr", "retained_mrr")),
        safe_divide("mrr", "starting_mrr").alias("net_retention"),
        safe_divide("retained_mrr", "starting_mrr").alias("gross_retention"),
    )


def trial_conversion(subscriptions: DataFrame) -> DataFrame:
    """Count converted, lost and undecided trials by start week and plan.

    A trial starts at a subscription's first trialing record. The first later active or canceled
    record determines its outcome. The ``conversion`` rate excludes undecided trials.
    """
    status = F.col("status")
    trials = keep_first_per_key(
        subscriptions.filter(status == "trialing"), SUBSCRIPTION_KEY, ["created_at"]
    ).select(
        *SUBSCRIPTION_KEY,
        "plan_id",
        week_start("event_date").alias("trial_week"),
        F.col("created_at").alias("begun_at"),
    )
    records = subscriptions.filter(status.isin("trialing", "active", "canceled"))
    is_outcome_record = (status != "trialing") & (
        F.col("created_at") > F.col("begun_at")
    )
    trial_outcomes = (
        salted_join(
            records.select(*SUBSCRIPTION_KEY, "created_at", "status"),
            trials,
            SUBSCRIPTION_KEY,
        )
        .groupBy(*trials.columns)
        .agg(
            F.min(F.when(is_outcome_record, F.struct("created_at", "status"))).alias(
                "outcome"
            )
        )
    )
    is_converted = F.col("outcome.status") == "active"
    is_lost = F.col("outcome.status") == "canceled"
    days_to_outcome = (
        F.unix_micros("outcome.created_at") - F.unix_micros("begun_at")
    ) / DAY
    return trial_outcomes.groupBy("trial_week", "plan_id").agg(
        F.count("*").alias("trials"),
        F.count_if(is_converted).alias("converted"),
        F.count_if(is_lost).alias("lost"),
        F.count_if(F.col("outcome").isNull()).alias("undecided"),
        safe_divide(F.count_if(is_converted), F.count("outcome")).alias("conversion"),
        F.avg(F.when(is_converted, days_to_outcome)).alias("mean_days_to_convert"),
    )


def survival(subscriptions: DataFrame, window: DateWindow) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per plan for subscriptions that started in the window.

    Subscriptions that end after the window are right-censored at their age on its last day.
    """
    has_valid_dates = F.col("end_date") >= F.col("start_date")
    cohort = current_records(subscriptions).filter(
        window.covers("start_date") & has_valid_dates
    )
    duration = F.datediff(F.least("end_date", F.lit(window.last)), "start_date").alias(
        "duration"
    )
    durations = cohort.groupBy("plan_id", duration).agg(
        F.count("*").alias("lasting"),
        F.count_if(F.col("end_date") <= window.last).alias("ended"),
    )

    duration_window = Window.partitionBy("plan_id").orderBy("duration")
    at_risk_window = (
        Window.partitionBy("plan_id")
        .orderBy(F.desc("duration"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    risk_table = durations.withColumns(
        {
            "at_risk": F.sum("lasting").over(at_risk_window),
            "from_age": F.lag("duration", default=-1).over(duration_window) + 1,
        }
    )
    daily_risk_table = risk_table.withColumn(
        "age_days", F.explode(F.sequence("from_age", "duration"))
    ).select(
        "plan_id",
        "age_days",
        "at_risk",
        F.when(F.col("age_days") == F.col("duration"), F.col("ended"))
        .otherwise(0)
        .alias("ended"),
    )
    conditional_survival = 1 - F.col("ended") / F.col("at_risk")
    return daily_risk_table.withColumn(
        "survival",
        F.product(conditional_survival).over(cumulative_window("age_days", "plan_id")),
    )


def find_overlapping_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Find each user's overlapping paid subscriptions, with the overlap count and first overlapping day.

    An interval overlaps those that start on or before its end, minus those that end before its start.
    Both counts come from a timeline with one row per user and day, which avoids a pairwise self-join.
    """
    paid_subscriptions = current_records(subscriptions).filter(
        (F.col("price") > 0) & (F.col("start_date") <= F.col("end_date"))
    )
    intervals, interval_count = materialize_with_count(
        paid_subscriptions.select(*SUBSCRIPTION_KEY, "start_date", "end_date"), "spans"
    )

    boundary_counts = (
        intervals.select(
            "user_id",
            F.posexplode(F.array("start_date", "end_date")).alias("side", "day"),
        )
        .groupBy("user_id", "day")
        .agg(
            F.count_if(F.col("side") == 0).alias("starts"),
            F.count_if(F.col("side") == 1).alias("ends"),
        )
    )
    running_counts = boundary_counts.withColumns(
        {
            "started": F.sum("starts").over(cumulative_window("day", "user_id")),
            "ended_before": F.sum("ends").over(cumulative_window("day", "user_id"))
            - F.col("ends"),
        }
    )
    lookahead_window = (
        Window.partitionBy("user_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    overlap_day = F.when(F.col("started") - F.col("ended_before") > 1, F.col("day"))
    timeline = running_counts.withColumn(
        "first_shared_day", F.min(overlap_day).over(lookahead_window)
    )

    start_stats = timeline.select(
        "user_id", F.col("day").alias("start_date"), "ended_before", "first_shared_day"
    )
    end_stats = timeline.select("user_id", F.col("day").alias("end_date"), "started")
    interval_stats = salted_join(
        intervals, start_stats, ["user_id", "start_date"], row_count=interval_count
    )
    interval_stats = salted_join(
        interval_stats, end_stats, ["user_id", "end_date"], row_count=interval_count
    )
    overlap_count = (F.col("started") - F.col("ended_before") - 1).alias(
        "overlap_count"
    )
    return interval_stats.select(
        *intervals.columns, overlap_count, "first_shared_day"
    ).filter(F.col("overlap_count") > 0)


def revenue_by_subscriber_state(
    amounts: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Aggregate daily purchases by the plan and status of the buyer's latest subscription record at purchase time.

    The as-of join unions records and purchases into one timeline per user and forward-fills the records.
    """
    records = keep_first_per_key(
        subscriptions, ["user_id", "created_at"], ["subscription_id", "status"]
    ).select(
        "user_id",
        F.col("created_at").alias("o_ts"),
        F.lit(False).alias("is_purchase"),
        F.struct("plan_id", "status").alias("record"),
    )
    purchases = (
        amounts.filter(is_purchase())
        .groupBy("user_id", "o_ts", "event_date")
        .agg(F.count("*").alias("purchases"), F.sum("amount_in_euros").alias("paid"))
        .withColumn("is_purchase", F.lit(True))
    )
    timeline = purchases.unionByName(records, allowMissingColumns=True)
    filled_timeline = with_window_measures(
        timeline,
        ["user_id"],
        ["o_ts", "is_purchase"],
        time_slice("o_ts"),
        state=previous_non_null("record"),
    )
    return (
        filled_timeline.filter("is_purchase")
        .select("*", F.col("state").isNotNull().alias("has_record"), "state.*")
        .groupBy("event_date", "has_record", "plan_id", "status")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            sum_or_zero("paid").alias("gross_revenue"),
        )
    )


def current_mrr(current_subscriptions: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count current subscriptions and sum unconverted prices by plan, status, currency and ``extra_group_cols``."""
    return current_subscriptions.groupBy(
        "plan_id", "status", "currency", *extra_group_cols
    ).agg(
        F.count("*").alias("subscriptions"), sum_or_zero(to_cents("price")).alias("mrr")
    )
