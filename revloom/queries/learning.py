"""Predictions, segments, forecasts and budget plans from models trained on the reporting period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from revloom.learning import forecast, marketing, predictions, segments
from revloom.models import currency
from revloom.period import Run
from revloom.plans.warehouse import Tables
from revloom.queries import DEFAULT_RUN

# Number of days held out at the end of the window to label churn and cancellations.
OUTCOME_DAYS = 14


def _cutoff(run: Run) -> date:
    return run.window.last - timedelta(OUTCOME_DAYS)


def _events_and_amounts(
    spark: SparkSession, data_dir: str, run: Run
) -> tuple[DataFrame, DataFrame]:
    tables = Tables.open(spark, data_dir, run)
    return tables.events(through="channel"), tables.history("amounts_to_euros")


def predict_user_churn(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Predict each user's probability of being inactive for the window's last two weeks from earlier activity."""
    return predictions.predict_user_churn(
        Tables.open(spark, data_dir, run).history("stage_events"), _cutoff(run)
    )


def current_churn_risk(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each user's lifetime value and probability of being inactive for the two weeks after the window."""
    return predictions.current_churn_risk(
        *_events_and_amounts(spark, data_dir, run), _cutoff(run), run.window.last
    )


def predict_user_ltv(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Predict each user's revenue in their second to fourth weeks from their first week."""
    return predictions.predict_user_ltv(
        *_events_and_amounts(spark, data_dir, run), run.window.last
    )


def predict_subscription_cancel(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Predict each ongoing subscription's probability of cancellation in the window's last two weeks."""
    tables = Tables.open(spark, data_dir, run)
    subscriptions = tables.history("stage_subscriptions")
    events = tables.history("stage_events")
    return predictions.predict_subscription_cancel(subscriptions, events, _cutoff(run))


def segment_users(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Group users into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_users(
        *_events_and_amounts(spark, data_dir, run), run.window.last
    )


def forecast_daily_revenue(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Forecast the last week's daily gross revenue per currency, alongside actuals and a prior-week baseline."""
    tables = Tables.open(spark, data_dir, run)
    events = tables.history("stage_events")
    rates = tables["stage_currency_rates"]
    amounts = currency.amounts_at_last_known_rate(
        events, rates, tables.history_days("stage_events")
    )
    return forecast.forecast_daily_revenue(amounts, run.window)


def spend_response_by_channel(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate the marginal new users per additional euro of spend in each channel."""
    return marketing.spend_response(Tables.open(spark, data_dir, run)["cac_by_channel"])


def plan_channel_budget(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """The division of the daily marketing budget that is expected to bring the most lifetime value."""
    cac = Tables.open(spark, data_dir, run)["cac_by_channel"]
    return marketing.plan_channel_budget(
        cac, *_events_and_amounts(spark, data_dir, run)
    )
