"""Model the response of user acquisition to marketing spend, and optimize budget allocation.

The inputs have one row per day and channel, so every fit here is a small Spark aggregation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.money import TOTAL
from revloom.models.ltv import final_ltv
from revloom.models.users import signups
from revloom.operators.calendar import cumulative_window
from revloom.sources.scratch import materialize

# Grid search values for the daily adstock carryover rate and the spend exponent (elasticity).
CARRYOVERS = tuple(tenths / 10 for tenths in range(8))
ELASTICITIES = tuple(tenths / 10 for tenths in range(2, 11))
# A fitted lift is shrunk by half when it is this many standard errors above zero.
HALF_WEIGHT_STD_ERRORS = 2

# Spend bounds and step size for a channel with a long history, as multiples of its mean daily spend.
LEAST_SPEND = 0.5
MOST_SPEND = 2.0
SPEND_STEP = 0.025
# Prior weight, in users, for shrinking a channel's value per user towards the overall mean.
PRIOR_USERS = 50


def _new_users() -> Column:
    return F.coalesce("new_user_count", F.lit(0))


def spend_response(cac: DataFrame) -> DataFrame:
    """Fit a least squares regression of new users on spend per channel, and derive the marginal CAC."""
    observations = cac.select(
        "channel", F.col("spend").alias("x"), _new_users().alias("y")
    )
    x_varies, y_varies = (F.min(name) < F.max(name) for name in ("x", "y"))
    fits = observations.groupBy("channel").agg(
        F.count("*").alias("days"),
        F.when(x_varies, F.when(y_varies, F.regr_slope("y", "x")).otherwise(0.0)).alias(
            "slope"
        ),
        F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(x_varies & y_varies, F.regr_r2("y", "x")).alias("r_squared"),
    )
    return fits.withColumn(
        "marginal_cac", F.when(F.col("slope") > 0, 1 / F.col("slope"))
    )


def response_curves(cac: DataFrame) -> DataFrame:
    """Return each channel's best fit of ``new users = base_users + lift * pressure ^ elasticity``.

    ``pressure`` is normalized adstock: the weighted mean of spend to date, with weights decaying by a factor of
    ``carryover`` per day. Days without spend data are treated as missing and excluded. Each grid point is fitted
    by least squares. ``lift`` is shrunk smoothly as its significance falls, and is 0 if no increasing curve fits.
    """
    observations = cac.select(
        "channel",
        "event_date",
        "spend",
        _new_users().alias("users"),
        F.collect_list(F.struct("event_date", "spend"))
        .over(cumulative_window("event_date", "channel"))
        .alias("earlier"),
    ).withColumn("carryover", F.explode(F.lit(list(CARRYOVERS))))

    def decay_weight(record: Column) -> Column:
        return F.pow("carryover", F.datediff("event_date", record["event_date"]))

    def weighted_sum(value_fn: Callable[[Column], Column | float]) -> Column:
        return F.aggregate(
            "earlier",
            F.lit(0.0),
            lambda acc, record: acc + decay_weight(record) * value_fn(record),
        )

    adstocked = observations.withColumn(
        "pressure",
        weighted_sum(lambda record: record["spend"]) / weighted_sum(lambda record: 1.0),
    )
    candidates = adstocked.withColumn(
        "elasticity", F.explode(F.lit(list(ELASTICITIES)))
    ).withColumn("x", F.pow("pressure", "elasticity"))
    has_positive_slope = (F.min("spend") < F.max("spend")) & (
        F.regr_slope("users", "x") > 0
    )
    count = F.count("*")
    r_squared = F.when(has_positive_slope, F.regr_r2("users", "x")).otherwise(0.0)
    # Squared t-statistic, regularized by 1 / count so that a perfect fit on a small sample carries little weight.
    t_squared = r_squared * (count - 2) / (1 - r_squared + 1 / count)
    lift = F.when(
        has_positive_slope,
        F.regr_slope("users", "x")
        * t_squared
        / (t_squared + HALF_WEIGHT_STD_ERRORS**2),
    ).otherwise(0.0)
    fits = candidates.groupBy("channel", "carryover", "elasticity").agg(
        count.alias("days"),
        F.avg("spend").alias("current_spend"),
        (F.avg("users") - lift * F.avg("x")).alias("base_users"),
        lift.alias("lift"),
        r_squared.alias("r_squared"),
    )
    rank_window = Window.partitionBy("channel").orderBy(
        F.desc("r_squared"), "carryover", F.desc("elasticity")
    )
    return (
        fits.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") == 1)
        .drop("rank")
    )


def value_per_user(events: DataFrame, amounts: DataFrame) -> DataFrame:
    """The mean lifetime value of each channel's signed-up users, that of a small channel pulled towards all."""
    users = signups(events).join(final_ltv(amounts), "user_id", "left")
    total_ltv = F.sum(F.coalesce(F.col("ltv").cast("double"), F.lit(0.0)))
    channels = users.groupBy("channel").agg(
        F.count("*").alias("users"), total_ltv.alias("value")
    )
    overall_mean = F.sum("value").over(Window.partitionBy()) / F.sum("users").over(
        Window.partitionBy()
    )
    shrunk_mean = (F.col("value") + PRIOR_USERS * overall_mean) / (
        F.col("users") + PRIOR_USERS
    )
    return channels.select("channel", shrunk_mean.alias("value_per_user"))


def _predict_daily_users(spend: Column) -> Column:
    return F.greatest(
        F.col("base_users") + F.col("lift") * F.pow(spend, "elasticity"), F.lit(0.0)
    )


def allocate_budget(curves: DataFrame) -> DataFrame:
    """Add the ``proposed_spend`` per channel that maximizes value for the current total daily budget.

    Every channel starts at its minimum spend, and the remainder is allocated greedily in steps by marginal
    value per euro. This is optimal because the curves are concave. Channels with less history are kept
    closer to their current spend.
    """
    adjustment_scale = (
        F.col("current_spend") * (F.col("days") - 1) / (F.col("days") + 1)
    )
    min_spend = F.col("current_spend") - (1 - LEAST_SPEND) * adjustment_scale
    step_count = round((MOST_SPEND - LEAST_SPEND) / SPEND_STEP)
    step_size = adjustment_scale * SPEND_STEP
    step_start = min_spend + F.col("step") * step_size
    gain = (
        F.col("lift")
        * (
            F.pow(step_start + step_size, "elasticity")
            - F.pow(step_start, "elasticity")
        )
        * F.col("value_per_user")
    )
    is_currently_funded = F.col("step") < round((1 - LEAST_SPEND) / SPEND_STEP)
    steps = (
        curves.filter(step_size > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(step_count - 1))))
        .select(
            "channel",
            "step",
            step_size.alias("size"),
            (gain / step_size).alias("gain"),
            is_currently_funded.alias("spent_now"),
        )
    )

    gain_window = Window.orderBy(F.desc("gain"), "step", "channel")
    budget = F.sum(F.when(F.col("spent_now"), F.col("size"))).over(Window.partitionBy())
    remaining_budget = budget - F.coalesce(
        F.sum("size").over(gain_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    allocations = steps.select(
        "channel",
        F.greatest(F.least(remaining_budget, F.col("size")), F.lit(0.0)).alias(
            "granted"
        ),
    )
    extra_spend = allocations.groupBy("channel").agg(F.sum("granted").alias("extra"))
    proposed_spend = F.coalesce(min_spend + F.col("extra"), F.col("current_spend"))
    return (
        curves.join(extra_spend, "channel", "left")
        .withColumn("proposed_spend", proposed_spend)
        .drop("extra")
    )


def plan_channel_budget(
    cac: DataFrame, events: DataFrame, amounts: DataFrame
) -> DataFrame:
    """Return each paid channel's response curve with its current and proposed daily spend, users and value."""
    channel_ltv = value_per_user(events, amounts)
    curves = (
        response_curves(cac)
        .join(channel_ltv, "channel", "left")
        .fillna(0.0, ["value_per_user"])
    )
    plan = allocate_budget(materialize(curves, "response-curves"))
    metric_cols = []
    for scenario in ("current", "proposed"):
        users = _predict_daily_users(F.col(f"{scenario}_spend"))
        metric_cols += [
            F.col(f"{scenario}_spend").try_cast(TOTAL).alias(f"{scenario}_spend"),
            users.alias(f"{scenario}_users"),
            (users * F.col("value_per_user")).alias(f"{scenario}_value"),
        ]
    return plan.select(
        "channel",
        "days",
        "carryover",
        "elasticity",
        "r_squared",
        "value_per_user",
        *metric_cols,
    )
