"""Seven-day forecast of daily gross revenue per currency."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import explode_date_range
from revloom.functions.money import coalesce_zero, total
from revloom.models.currency import is_purchase
from revloom.period import DateWindow
from revloom.sources.scratch import materialize_measuring

HORIZON_DAYS = 7
# Half-life of the exponentially decaying observation weights.
HALF_LIFE_DAYS = 14
# Fraction of the fitted trend that is extrapolated into the forecast.
DAMPING = 0.8


def forecast_daily_revenue(amounts: DataFrame, window: DateWindow) -> DataFrame:
    """Forecast the window's last week from all earlier ``amounts``, with actuals and a prior-week baseline.

    Purchases are first aggregated by currency and day, and the model is fitted on those totals.
    """
    cutoff = window.last - timedelta(HORIZON_DAYS)
    daily_totals = amounts.filter(
        is_purchase() & F.col("amount_in_euros").isNotNull()
    ).groupBy("currency", "event_date")
    daily_totals, metrics = materialize_measuring(
        daily_totals.agg(total("amount_in_euros").alias("revenue")),
        "daily-revenue",
        first_day=F.min("event_date"),
    )
    first_day = min(metrics["first_day"] or cutoff, cutoff - timedelta(6))
    currencies = (
        daily_totals.filter(F.col("event_date") <= cutoff).select("currency").distinct()
    )
    daily_series = (
        currencies.withColumn(
            "event_date", explode_date_range(F.lit(first_day), F.lit(window.last))
        )
        .join(daily_totals, ["currency", "event_date"], "left")
        .withColumn("revenue", coalesce_zero("revenue"))
    )

    prior_week_revenue = F.lag("revenue", 7).over(
        Window.partitionBy("currency").orderBy("event_date")
    )
    actuals = daily_series.select(
        "currency",
        "event_date",
        F.col("revenue").alias("actual_revenue"),
        coalesce_zero(prior_week_revenue).alias("baseline_revenue"),
    )
    return actuals.join(
        project_revenue(daily_series.filter(F.col("event_date") <= cutoff), cutoff),
        ["currency", "event_date"],
    )


def project_revenue(history: DataFrame, cutoff: date) -> DataFrame:
    """Extrapolate each currency's gap-free daily ``revenue`` from its trend and day-of-week seasonality.

    Seasonality is shrunk towards the pooled pattern of all currencies to the extent that noise explains the
    difference. A currency that sells three days a week keeps its own pattern; a sparse one relies on the pooled one.
    """
    currency_estimates = _weekday_estimates(history, cutoff)
    overall_estimates = currency_estimates.groupBy("ahead").agg(
        F.sum("estimate").alias("overall")
    )
    pooled = currency_estimates.join(overall_estimates, "ahead").withColumn(
        "pooled",
        _sum_over_week("estimate")
        * _divide_or_zero("overall", _sum_over_week("overall")),
    )
    difference = F.col("estimate") - F.col("pooled")
    currency_weight = F.greatest(
        1 - _divide_or_zero(_sum_over_week("variance"), _sum_over_week(difference**2)),
        F.lit(0.0),
    )
    return pooled.select(
        "currency",
        F.date_add(F.lit(cutoff), "ahead").alias("event_date"),
        F.round(F.col("pooled") + currency_weight * difference, 2).alias(
            "forecast_revenue"
        ),
    )


def _weekday_estimates(history: DataFrame, cutoff: date) -> DataFrame:
    """Return a same-weekday ``estimate`` and its ``variance`` for each currency and number of days ``ahead``.

    Each weekday's weighted mean is extrapolated at the currency's growth rate. The rate is fitted
    within weekdays and shrunk towards zero the less statistically significant it is.
    """
    day_offset = F.datediff("event_date", F.lit(cutoff))
    revenue = F.col("revenue").cast("double")
    weight = F.pow(2.0, day_offset / HALF_LIFE_DAYS)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def weighted_covariance(x: Column, y: Column) -> Column:
        return weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)

    weekday_stats = history.groupBy(
        "currency", (F.pmod(day_offset - 1, F.lit(7)) + 1).alias("ahead")
    ).agg(
        weighted_mean(revenue).alias("level"),
        weighted_mean(day_offset).alias("centre"),
        weighted_covariance(day_offset, day_offset).alias("day_spread"),
        weighted_covariance(day_offset, revenue).alias("rise"),
        weighted_covariance(revenue, revenue).alias("spread"),
        (F.sum(weight) / weighted_mean(weight)).alias("samples"),
    )
    level = F.col("level")
    growth = F.col("growth")
    day_variance = F.col("day_spread")
    growth_denominator = _sum_over_week(day_variance * level)
    residual_variance = (
        F.col("spread")
        - 2 * growth * level * F.col("rise")
        + (growth * level) ** 2 * day_variance
    )
    growth_variance = _divide_or_zero(
        _sum_over_week(F.col("variance") * day_variance), growth_denominator**2
    )
    shrunk_growth = growth * _divide_or_zero(growth**2, growth**2 + growth_variance)
    estimate = level * (
        1 + shrunk_growth * (DAMPING * F.col("ahead") - F.col("centre"))
    )
    return (
        weekday_stats.withColumn(
            "growth", _divide_or_zero(_sum_over_week("rise"), growth_denominator)
        )
        .withColumn(
            "variance",
            F.greatest(residual_variance, F.lit(0.0))
            / F.greatest(F.col("samples") - 1, F.lit(1.0)),
        )
        .select(
            "currency",
            "ahead",
            F.greatest(estimate, F.lit(0.0)).alias("estimate"),
            "variance",
        )
    )


def _sum_over_week(value: str | Column) -> Column:
    return F.sum(value).over(Window.partitionBy("currency"))


def _divide_or_zero(numerator: str | Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
