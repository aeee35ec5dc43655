"""Point-in-time user activity features for linear models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.models.currency import is_purchase, is_refund
from revloom.models.users import is_signup

# Half-lives for activity decay and thresholds for the inactivity flags, both in days.
HALF_LIVES = (1, 4, 14)
INACTIVITY_THRESHOLDS = (1, 4, 8, 15)


def daily_counts(events: DataFrame) -> DataFrame:
    """Count each user's daily events by type, so downstream joins see one row per user and day."""
    return events.groupBy("user_id", "event_date").agg(
        F.count("*").alias("events"),
        F.count_if(is_signup()).alias("signups"),
        F.count_if(F.col("event_type") == "checkout").alias("checkouts"),
        F.count_if(is_purchase()).alias("purchases"),
        F.count_if(is_refund()).alias("refunds"),
    )


def activity_features(daily_activity: DataFrame) -> DataFrame:
    """Build one feature row per user from ``daily_counts`` with an added ``as_of`` date, ignoring later activity.

    Counts are log-transformed so that a single outlier account cannot dominate a model.
    """
    age = F.datediff("as_of", "event_date")
    recency, tenure = F.min(age), F.max(age)
    features = {
        "recency": F.log1p(recency),
        "tenure": F.log1p(tenure),
        "active_days": F.log(F.count("*")),
        "active_share": F.count("*") / (tenure + 1),
        "buying_days": F.log1p(F.count_if(F.col("purchases") > 0)),
        **{
            name: F.log1p(F.sum(name))
            for name in ("events", "signups", "checkouts", "purchases", "refunds")
        },
        **{
            f"activity_{half_life}": F.log1p(F.sum(F.pow(F.lit(0.5), age / half_life)))
            for half_life in HALF_LIVES
        },
        **{
            f"silent_{threshold}": (recency >= threshold).cast("double")
            for threshold in INACTIVITY_THRESHOLDS
        },
    }
    return (
        daily_activity.filter(age >= 0)
        .groupBy("user_id")
        .agg(*(expr.alias(name) for name, expr in features.items()))
    )
