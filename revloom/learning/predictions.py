"""Predict user churn, subscription cancellations and new-user revenue.

Each job builds point-in-time features for a past date and trains on the outcomes that followed. The ``predict``
jobs return the label alongside an out-of-fold score, so accuracy can be evaluated directly from their output.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.money import coalesce_zero, sum_or_zero
from revloom.learning.crossfit import (
    fit_amount,
    fit_probability,
    held_out,
    calibrate_to_total,
)
from revloom.learning.features import activity_features, daily_counts
from revloom.models.ltv import daily_user_revenue, final_ltv
from revloom.models.subscriptions import SUBSCRIPTION_KEY, active_intervals
from revloom.models.users import signups
from revloom.operators.joins import salted_join
from revloom.sources.scratch import materialize

# Inclusive ends of the feature and target windows for new-user revenue, in days since signup.
LAST_FEATURE_DAY = 6
LAST_TARGET_DAY = 27

# Historical statuses of an active subscription that are used as cancellation features.
FEATURE_STATUSES = ("trialing", "past_due", "canceled")


def _activity_features_as_of(events: DataFrame, cutoff: date) -> DataFrame:
    past_events = events.filter(F.col("event_date") <= cutoff)
    return activity_features(
        daily_counts(past_events).withColumn("as_of", F.lit(cutoff))
    )


def _feature_columns(examples: DataFrame, *excluded_cols: str) -> list[str]:
    return [name for name in examples.columns if name not in excluded_cols]


def _churn_examples(events: DataFrame, cutoff: date) -> DataFrame:
    retained = (
        events.filter(F.col("event_date") > cutoff)
        .select("user_id", F.lit(0).alias("churned"))
        .distinct()
    )
    labelled = (
        _activity_features_as_of(events, cutoff)
        .join(retained, "user_id", "left")
        .fillna(1, ["churned"])
    )
    return materialize(labelled, "churn-examples")


def _fit_churn(examples: DataFrame) -> Column:
    return fit_probability(
        examples,
        _feature_columns(examples, "user_id", "churned"),
        F.col("churned") == 1,
    )


def predict_user_churn(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the ``churned`` label (no later events) and churn probability for each user seen by the cutoff."""
    examples = _churn_examples(events, cutoff)
    return examples.select(
        "user_id",
        "churned",
        held_out(examples, "user_id", _fit_churn).alias("churn_score"),
    )


def current_churn_risk(
    events: DataFrame, amounts: DataFrame, cutoff: date, today: date
) -> DataFrame:
    """Return each user's ``ltv`` and probability of being inactive for the next ``today - cutoff`` days.

    The model is trained on churn observed after the cutoff and applied to features as of ``today``.
    """
    score = _fit_churn(_churn_examples(events, cutoff))
    users = _activity_features_as_of(events, today).join(
        final_ltv(amounts), "user_id", "left"
    )
    return users.select(
        "user_id", coalesce_zero("ltv").alias("ltv"), score.alias("churn_score")
    )


def predict_user_ltv(
    events: DataFrame, amounts: DataFrame, last_day: date
) -> DataFrame:
    """Return week 1 revenue, and actual and predicted revenue for weeks 2-4, per user with four weeks since signup.

    Most users spend nothing more, so this uses a hurdle model: the probability of spending times a typical amount.
    """
    users = signups(events).filter(
        F.col("signup_date") <= last_day - timedelta(LAST_TARGET_DAY)
    )
    users = users.select(
        "user_id",
        "signup_date",
        F.date_add("signup_date", LAST_FEATURE_DAY).alias("as_of"),
    )

    def sum_revenue_between(start_day: int, end_day: int) -> Column:
        return sum_or_zero(
            F.when(
                F.datediff("event_date", "signup_date").between(start_day, end_day),
                F.col("revenue"),
            )
        )

    revenue = (
        users.join(daily_user_revenue(amounts), "user_id", "left")
        .groupBy("user_id")
        .agg(
            sum_revenue_between(0, LAST_FEATURE_DAY).alias("early_revenue"),
            sum_revenue_between(LAST_FEATURE_DAY + 1, LAST_TARGET_DAY).alias(
                "later_revenue"
            ),
        )
        .withColumn("early_spend", F.log1p(F.greatest("early_revenue", F.lit(0))))
    )
    activity = activity_features(users.join(daily_counts(events), "user_id"))
    examples = materialize(revenue.join(activity, "user_id"), "ltv-examples")
    features = _feature_columns(examples, "user_id", "early_revenue", "later_revenue")

    def fit(train_df: DataFrame) -> Column:
        target = F.col("later_revenue")
        uncalibrated = fit_probability(train_df, features, target > 0) * fit_amount(
            train_df.filter(target > 0), features, target
        )
        return calibrate_to_total(train_df, uncalibrated, target)

    prediction = held_out(examples, "user_id", fit).alias("predicted_revenue")
    return examples.select("user_id", "early_revenue", "later_revenue", prediction)


def predict_subscription_cancel(
    subscriptions: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Return whether each subscription active at the cutoff was later ``canceled``, and the predicted probability.

    Users on a shared plan cancel together, so folds are grouped by subscription ID to avoid leakage.
    """
    key_cols = list(SUBSCRIPTION_KEY)
    past_records = subscriptions.filter(F.col("event_date") <= cutoff)

    def days_since(date_col: str) -> Column:
        return F.datediff(F.lit(cutoff), date_col)

    subscription_features = (
        active_intervals(past_records, cutoff)
        .filter(F.col("runs_to") == cutoff)
        .select(
            *key_cols,
            F.log1p(days_since("start_date")).alias("age"),
            F.exp(-days_since("start_date") / 14).alias("newness"),
            F.log1p(days_since("event_date")).alias("unchanged_for"),
            F.exp(days_since("end_date") / 14).alias("end_in_sight"),
            F.log1p(F.greatest("price", F.lit(0.0))).alias("price"),
            F.coalesce(F.col("price") <= 0, F.lit(False)).cast("double").alias("free"),
        )
    )
    history_features = past_records.groupBy(*key_cols).agg(
        F.log(F.count("*")).alias("records"),
        *(
            F.log1p(F.count_if(F.col("status") == status)).alias(f"was_{status}")
            for status in FEATURE_STATUSES
        ),
    )
    cancellations = subscriptions.filter(
        (F.col("event_date") > cutoff) & (F.col("status") == "canceled")
    )
    labels = cancellations.select(*key_cols, F.lit(1).alias("canceled")).distinct()
    active_subscriptions = subscription_features.join(history_features, key_cols).join(
        labels, key_cols, "left"
    )

    activity = materialize(
        _activity_features_as_of(events, cutoff).withColumn("has_events", F.lit(1.0)),
        "activity",
    )
    examples = materialize(
        salted_join(active_subscriptions, activity, ["user_id"], "left").fillna(0),
        "cancel-examples",
    )
    features = _feature_columns(examples, *key_cols, "canceled")
    score = held_out(
        examples,
        "subscription_id",
        lambda train_df: fit_probability(train_df, features, F.col("canceled") == 1),
    )
    return examples.select(*key_cols, "canceled", score.alias("cancel_score"))
