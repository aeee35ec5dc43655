"""Reports on activity, retention and conversion."""

from pyspark.sql import DataFrame, SparkSession

from revloom.analytics import engagement, sketches
from revloom.period import Run
from revloom.plans.warehouse import Tables, Warehouse
from revloom.queries import DEFAULT_RUN
from revloom.sources.tables import WriteDistribution


def rolling_active_users(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute daily, weekly and monthly active users and the stickiness ratio."""
    tables = Tables.open(spark, data_dir, run)
    lookback_window = run.window.widened(before=max(engagement.TRAILING_DAYS.values()))
    return engagement.rolling_active_users(
        tables.during("stage_events", lookback_window), run.window
    )


def weekly_growth_accounting(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count new, retained, resurrected and churned users per week."""
    tables = Tables.open(spark, data_dir, run)
    return engagement.weekly_growth_accounting(
        tables.history("stage_events"), run.window
    )


def retention_by_channel(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute weekly retention by signup channel."""
    tables = Tables.open(spark, data_dir, run)
    return engagement.retention_by_channel(tables.events(through="channel"), run.window)


def signup_to_purchase_funnel(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute conversion from signup to first and repeat purchase, and time to convert, by channel."""
    tables = Tables.open(spark, data_dir, run)
    return engagement.signup_to_purchase_funnel(tables.events(through="channel"))


def user_sessions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Sessionize user events and return each session with its entry page and purchases."""
    tables = Tables.open(spark, data_dir, run)
    return engagement.user_sessions(tables.events(through="page", days=run.window))


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Store a sketch per day and channel, and use them to estimate trailing 1-, 7- and 28-day active users."""
    tables = Tables.open(spark, data_dir, run)
    sketch_table = Warehouse.at(spark, output).table(
        "gold",
        "activity_sketches",
        sketches.ACTIVITY_SKETCH_COLUMNS,
        "event_date",
        layout=WriteDistribution.SUMMARY,
    )
    sketch_table.merge_window(
        sketches.activity_sketches(tables["stage_events"], tables.signup_events),
        run.window,
    )
    lookback_window = run.window.widened(before=max(sketches.TRAILING_SPANS))
    return sketches.trailing_active_users(
        sketch_table.read(lookback_window.days()), run.window
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find heavy hitters: shared or automated accounts with a disproportionate share of each day's events."""
    tables = Tables.open(spark, data_dir, run)
    return sketches.find_heavy_hitters(tables["stage_events"])
