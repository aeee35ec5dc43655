"""Marketing channel attribution: first-touch, last-touch, linear and Markov models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.dates import HOUR
from revloom.functions.money import safe_divide, sum_or_zero
from revloom.models.currency import is_purchase
from revloom.models.staging import UNKNOWN_CHANNEL
from revloom.operators.joins import salted_join
from revloom.operators.markov import DENSE_STATES, expected_visits
from revloom.operators.ordered import (
    Measure,
    next_non_null,
    previous_non_null,
    running_min,
    running_sum,
    with_window_measures,
    time_slice,
)
from revloom.sources.scratch import materialize, materialize_measuring

LOOKBACK = 168 * HOUR

# Markov chain states. Channel names are prefixed so they cannot collide with the reserved states.
_START = "start"
_CONVERSION = "conversion"
_LOSS = "loss"
_CHANNEL = "channel "

# Tie-break order for rows with the same timestamp in a user's timeline.
_LOOKBACK_OPENS, _TOUCH, _PURCHASE = range(3)


def touches(events: DataFrame) -> DataFrame:
    """Count ``touches`` (events with a known channel) per user, timestamp and channel."""
    channel_events = events.filter(~F.col("channel").isin(UNKNOWN_CHANNEL, ""))
    return channel_events.groupBy("user_id", "o_ts", "channel").agg(
        F.count("*").alias("touches")
    )


def _scan_user_timeline(
    touch_counts: DataFrame, markers: DataFrame, **measures: Measure
) -> DataFrame:
    timeline = touch_counts.withColumn("step", F.lit(_TOUCH)).unionByName(
        markers, allowMissingColumns=True
    )
    return with_window_measures(
        timeline,
        ["user_id"],
        ["o_ts", "step", "channel"],
        time_slice("o_ts"),
        **measures
    )


def _lookback_boundaries(purchases: DataFrame, lookback: int) -> DataFrame:
    """Explode each purchase into two timeline rows: the start of its lookback window and the purchase that ends it."""
    lookback_start = F.timestamp_micros(F.unix_micros("bought_at") - lookback)
    boundaries = F.array(
        F.struct(
            lookback_start.alias("o_ts"),
            F.lit(_LOOKBACK_OPENS).alias("step"),
            F.lit(1).alias("sign"),
        ),
        F.struct(
            F.col("bought_at").alias("o_ts"),
            F.lit(_PURCHASE).alias("step"),
            F.lit(-1).alias("sign"),
        ),
    )
    return purchases.select("*", F.inline(boundaries))


def revenue_attribution(
    events: DataFrame, amounts: DataFrame, lookback: int = LOOKBACK
) -> DataFrame:
    """Attribute purchase revenue to channels using first-touch, last-touch and linear models.

    Joining purchases to touches would be quadratic for shared accounts, so this makes two passes over
    each user's timeline. The first counts the touches in each lookback window. The second adds each
    purchase's per-touch credit at the window start and subtracts it at the end, so the running sum at
    a touch is its total credit. Purchases without touches are attributed to the unknown channel.
    """
    touch_counts = materialize(touches(events), "touches")
    purchases = (
        amounts.filter(is_purchase() & F.col("amount_in_euros").isNotNull())
        .groupBy("user_id", F.col("o_ts").alias("bought_at"))
        .agg(F.sum("amount_in_euros").alias("paid"))
    )
    recency_key = F.when(
        F.col("step") == _TOUCH,
        F.struct((-F.unix_micros("o_ts")).alias("age"), "channel"),
    )
    timeline = _scan_user_timeline(
        touch_counts,
        _lookback_boundaries(purchases, lookback),
        seen=running_sum("touches"),
        next_channel=next_non_null("channel"),
        latest=running_min(recency_key),
    )
    lookbacks = materialize(
        timeline.filter(F.col("step") != _TOUCH)
        .groupBy("user_id", "bought_at", "paid")
        .agg(
            F.sum(-F.col("sign") * F.col("seen")).alias("inside"),
            F.max(
                F.when(F.col("step") == _LOOKBACK_OPENS, F.col("next_channel"))
            ).alias("first"),
            F.max(F.when(F.col("step") == _PURCHASE, F.col("latest.channel"))).alias(
                "last"
            ),
        ),
        "lookbacks",
    )

    has_touches = F.col("inside") > 0
    # Cast to decimal so that adding and subtracting a share cancels exactly in the running sum.
    share = (
        (F.col("paid").cast("double") * F.col("sign") / F.col("inside"))
        .cast("decimal(38,18)")
        .alias("share")
    )
    share_deltas = _lookback_boundaries(lookbacks.filter(has_touches), lookback).select(
        "user_id", "o_ts", "step", "sign", share
    )
    running_credits = _scan_user_timeline(
        touch_counts,
        share_deltas,
        earned=running_sum("share"),
        open_lookbacks=running_sum("sign"),
    )
    linear_credits = running_credits.filter(
        (F.col("step") == _TOUCH) & (F.col("open_lookbacks") > 0)
    ).select(
        "channel", (F.col("earned").cast("double") * F.col("touches")).alias("linear")
    )

    def resolve_channel(channel_col: str) -> Column:
        return (
            F.when(has_touches, F.col(channel_col))
            .otherwise(UNKNOWN_CHANNEL)
            .alias("channel")
        )

    unattributed_revenue = F.when(~has_touches, F.col("paid").cast("double")).alias(
        "linear"
    )
    credits = linear_credits.unionByName(
        lookbacks.select(
            resolve_channel("first"), F.col("paid").alias("first"), unattributed_revenue
        ),
        allowMissingColumns=True,
    ).unionByName(
        lookbacks.select(resolve_channel("last"), F.col("paid").alias("last")),
        allowMissingColumns=True,
    )
    return credits.groupBy("channel").agg(
        sum_or_zero("first").alias("first_touch_revenue"),
        sum_or_zero("last").alias("last_touch_revenue"),
        F.coalesce(F.sum("linear"), F.lit(0.0)).alias("linear_revenue"),
    )


def count_path_transitions(events: DataFrame) -> DataFrame:
    """Count transitions (``steps``) from ``source`` to ``target`` state on users' paths to their first purchase.

    Each path begins in the start state, follows the user's channel touches, and ends in conversion or loss.
    """
    first_purchases = (
        events.filter(is_purchase()).groupBy("user_id").agg(F.min("o_ts").alias("o_ts"))
    )
    is_conversion = F.col("step") == _PURCHASE
    state = F.when(is_conversion, _CONVERSION).otherwise(
        F.concat(F.lit(_CHANNEL), "channel")
    )
    timeline = _scan_user_timeline(
        touches(events),
        first_purchases.withColumn("step", F.lit(_PURCHASE)),
        bought=running_sum(is_conversion.cast("int")),
        before=previous_non_null("channel"),
        after=next_non_null(state),
    )

    def build_transition(source: Column, target: Column, count: Column) -> Column:
        return F.struct(
            source.alias("source"),
            target.alias("target"),
            count.cast("long").alias("steps"),
        )

    transitions = F.array(
        build_transition(F.lit(_START), state, F.col("before").isNull()),
        build_transition(state, state, F.col("touches") - 1),
        build_transition(state, F.coalesce("after", F.lit(_LOSS)), F.lit(1)),
    )
    return (
        timeline.filter(F.col("bought") == 0)
        .select(F.inline(transitions))
        .filter(F.col("steps") > 0)
        .groupBy("source", "target")
        .agg(F.sum("steps").alias("steps"))
    )


def markov_attribution(
    events: DataFrame, dense_states: int = DENSE_STATES
) -> DataFrame:
    """Compute each channel's Markov removal effect: the share of first purchases lost without it.

    Removing a channel loses exactly the conversions that pass through it, so the chain is solved once
    for all channels. The number of paths reaching a channel is its touch count divided by the expected
    visits per such path. ``dense_states`` only affects how the work is distributed, not the result.
    """
    source, target = F.col("source"), F.col("target")
    conversions = F.sum(F.when(target == _CONVERSION, F.col("steps")))
    transitions, transition_metrics = materialize_measuring(
        count_path_transitions(events),
        "steps",
        conversions=conversions,
        steps=F.count("*"),
    )
    outgoing_totals = materialize(
        transitions.groupBy("source").agg(F.sum("steps").alias("touches")), "states"
    )
    channels = outgoing_totals.filter(source != _START)
    edges = salted_join(
        transitions.filter(target != _LOSS),
        outgoing_totals,
        ["source"],
        row_count=transition_metrics["steps"],
    )
    visits = expected_visits(
        edges.withColumn("weight", F.col("steps") / F.col("touches")),
        _CONVERSION,
        dense_states,
    )

    removal_effect = (
        F.col("touches")
        / F.col("own_visits")
        * F.col("goal_visits")
        / F.lit(transition_metrics["conversions"]).cast("long")
    )
    effects, effect_metrics = materialize_measuring(
        channels.join(visits, source == F.col("state")).select(
            F.substr(source, F.lit(len(_CHANNEL) + 1)).alias("channel"),
            "touches",
            removal_effect.alias("removal_effect"),
        ),
        "effects",
        total=F.sum("removal_effect"),
    )
    return effects.withColumn(
        "share", safe_divide("removal_effect", F.lit(effect_metrics["total"]))
    )
