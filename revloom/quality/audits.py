"""Source data quality audits: missing values, duplicates, late arrivals, volume anomalies and date gaps."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.dates import HOUR, time_bucket, utc_date
from revloom.functions.money import REPORTING_CURRENCY
from revloom.functions.parsing import evaluate_once, parse_instant, parse_number
from revloom.models.acquisition import cac_matches_spend
from revloom.models.currency import euro_rates, is_purchase_or_refund
from revloom.models.staging import EVENT_KEY, SUBSCRIPTION_RECORD_KEY, clean_events
from revloom.models.users import is_signup
from revloom.operators.calendar import cumulative_window
from revloom.period import DateWindow, midnight
from revloom.quality import checks
from revloom.sources.bronze import EVENT_FIELDS, SOURCE_FIELDS
from revloom.sources.scratch import materialize

TablesByName = Mapping[str, DataFrame]

# Fields that a raw row must have in order to be staged.
REQUIRED_FIELDS = {
    "raw_events": ("event_id", "user_id", "event_time"),
    "raw_subscriptions": ("subscription_id", "user_id", "created_at"),
    "marketing_spend": ("spend_date", "channel", "spend"),
    "currency_rates": ("rate_date", "from_currency", "to_currency"),
}

# Fields that should uniquely identify a raw row.
BUSINESS_KEYS = {
    "raw_subscriptions": SUBSCRIPTION_RECORD_KEY,
    "marketing_spend": ("spend_date", "channel"),
    "currency_rates": ("rate_date", "from_currency", "to_currency"),
}

# Row-level validation rules for each model.
ROW_RULES: dict[str, dict[str, Callable[[], Column]]] = {
    "amounts_to_euros": {
        "amount_not_negative": lambda: F.col("amount") >= 0,
        "tax_within_amount": lambda: F.col("tax") <= F.col("amount"),
    },
    "stage_subscriptions": {
        "price_not_negative": lambda: F.col("price") >= 0,
        "starts_before_end": lambda: F.col("start_date") <= F.col("end_date"),
    },
    "cac_by_channel": {"cac_matches_spend": cac_matches_spend},
}


def _aggregate_to_rows(df: DataFrame, summaries: list[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single pass, and return each as a row."""
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def audit_required_values(bronze: TablesByName) -> DataFrame:
    """Count null and blank values in each required field. Only nulls fail the audit."""

    def build_summary(source: str, field: str) -> Column:
        null_count = F.count_if(F.col(field).isNull())
        return F.struct(
            F.lit(source).alias("source_table"),
            F.lit(field).alias("column_name"),
            F.count("*").alias("total_rows"),
            null_count.alias("null_rows"),
            F.count_if(F.trim(field) == "").alias("blank_rows"),
            (null_count == 0).alias("passed"),
        )

    source_summaries = (
        _aggregate_to_rows(
            bronze[source], [build_summary(source, field) for field in fields]
        )
        for source, fields in REQUIRED_FIELDS.items()
    )
    return reduce(DataFrame.union, source_summaries)


def required_value_violations(bronze: TablesByName) -> dict[str, DataFrame]:
    """Return the raw rows counted as null by ``audit_required_values``, keyed by ``source.field``."""
    return {
        f"{source}.{field}": checks.null_rows(bronze[source], field)
        for source, fields in REQUIRED_FIELDS.items()
        for field in fields
    }


def audit_row_rules(models: TablesByName) -> DataFrame:
    """Count the rows where each rule evaluates to true, false or null. Only false results fail the audit."""

    def build_summary(name: str, rule: Column) -> Column:
        return F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(rule).alias("true_rows"),
            F.count_if(~rule).alias("false_rows"),
            F.count_if(rule.isNull()).alias("unknown_rows"),
            (F.count_if(~rule) == 0).alias("passed"),
        )

    model_summaries = (
        _aggregate_to_rows(
            models[model], [build_summary(name, rule()) for name, rule in rules.items()]
        )
        for model, rules in ROW_RULES.items()
    )
    return reduce(DataFrame.union, model_summaries)


def row_rule_violations(models: TablesByName) -> dict[str, DataFrame]:
    """Return the rows that fail each rule in ``audit_row_rules``, keyed by rule name."""
    return {
        name: checks.rule_violations(models[model], rule())
        for model, rules in ROW_RULES.items()
        for name, rule in rules.items()
    }


def reused_event_ids(events: DataFrame) -> DataFrame:
    """Summarize event IDs that remain duplicated after staging because their users, types or timestamps differ.

    A plain count finds the duplicate IDs first, so the distinct counts only run on that small subset.
    """
    duplicate_ids = materialize(
        checks.duplicate_keys(events, ["event_id"]), "reused-ids"
    )
    return (
        events.join(duplicate_ids, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct(F.struct("event_type")).alias("n_types"),
            F.min("o_ts").alias("first_ts"),
            F.max("o_ts").alias("last_ts"),
        )
    )


def duplicate_business_keys(bronze: TablesByName) -> DataFrame:
    """Find duplicate business keys in raw sources. ``n_versions`` is 1 for exact duplicates and higher for conflicts."""
    key_aliases = [
        f"key_{position}"
        for position in range(1, max(map(len, BUSINESS_KEYS.values())) + 1)
    ]

    def find_duplicates(source: str, key_columns: tuple[str, ...]) -> DataFrame:
        versions = bronze[source].groupBy(*SOURCE_FIELDS[source]).count()
        padded_key = [
            *map(F.col, key_columns),
            *[F.lit(None).cast("string")] * (len(key_aliases) - len(key_columns)),
        ]
        key_counts = versions.groupBy(
            *(column.alias(alias) for column, alias in zip(padded_key, key_aliases))
        ).agg(F.sum("count").alias("n_records"), F.count("*").alias("n_versions"))
        return key_counts.filter(F.col("n_records") > 1).select(
            F.lit(source).alias("source_table"), "*"
        )

    return reduce(
        DataFrame.union,
        (
            find_duplicates(source, key_columns)
            for source, key_columns in BUSINESS_KEYS.items()
        ),
    )


def with_rejection_reason(raw_events: DataFrame, window: DateWindow) -> DataFrame:
    """Add a ``rejection`` column with the reason, if any, that staging drops an event before deduplication."""
    rejection_reason = (
        F.when(F.col("event_id").isNull(), "no_event_id")
        .when(F.col("user_id").isNull(), "no_user_id")
        .when(F.col("_instant").isNull(), "bad_time")
        .when(~window.covers_instant("_instant"), "outside_window")
    )
    parsed_events = raw_events.withColumn(
        "_instant", evaluate_once(parse_instant("event_time"))
    )
    return parsed_events.select(
        *raw_events.columns, rejection_reason.alias("rejection")
    )


def invalid_events(raw_events: DataFrame, window: DateWindow) -> DataFrame:
    """Return raw events that staging rejects or that have an invalid amount or tax, with their original values.

    ``fault`` holds the first validation error and ``is_dropped`` marks rejected events. An event with
    an invalid amount or tax is still staged, with that field set to null.
    """

    def is_unparseable(field: str) -> Column:
        return (
            is_purchase_or_refund()
            & F.col(field).isNotNull()
            & parse_number(field).isNull()
        )

    monetary_error = (
        F.when(is_purchase_or_refund() & F.col("amount").isNull(), "no_amount")
        .when(is_unparseable("amount"), "bad_amount")
        .when(is_unparseable("tax"), "bad_tax")
    )
    validated_events = with_rejection_reason(raw_events, window).select(
        *EVENT_FIELDS,
        "loaded_at",
        F.coalesce("rejection", monetary_error).alias("fault"),
        F.col("rejection").isNotNull().alias("is_dropped"),
        utc_date("loaded_at").alias("load_date"),
    )
    return validated_events.filter(F.col("fault").isNotNull())


def _first_arrivals(raw_events: DataFrame, window: DateWindow) -> DataFrame:
    events = clean_events(raw_events, window, carry=["loaded_at"])
    return events.groupBy(*EVENT_KEY, "event_date").agg(
        utc_date(F.min("loaded_at")).alias("load_date")
    )


def staging_outcomes(raw_events: DataFrame, window: DateWindow) -> DataFrame:
    """Count raw events by load date and staging outcome: ``kept``, ``repeat`` (duplicate) or a rejection reason.

    All valid rows are initially counted as ``repeat``, then one row per event is reclassified as ``kept``.
    """
    initial_counts = with_rejection_reason(raw_events, window).select(
        utc_date("loaded_at").alias("load_date"),
        F.coalesce("rejection", F.lit("repeat")).alias("outcome"),
        F.lit(1).alias("rows"),
    )
    deltas = F.create_map(F.lit("kept"), F.lit(1), F.lit("repeat"), F.lit(-1))
    adjustments = _first_arrivals(raw_events, window).select(
        "load_date", F.explode(deltas).alias("outcome", "rows")
    )
    totals = (
        initial_counts.unionByName(adjustments)
        .groupBy("load_date", "outcome")
        .agg(F.sum("rows").alias("row_count"))
    )
    return totals.filter(F.col("row_count") > 0)


def arrival_lags(raw_events: DataFrame, window: DateWindow) -> DataFrame:
    """Count events by ingestion lag (days from event date to first load), with the cumulative share at each lag."""
    by_lag = _first_arrivals(raw_events, window).groupBy(
        F.datediff("load_date", "event_date").alias("lag_days")
    )
    counts = by_lag.agg(
        F.count("*").alias("event_count"),
        F.count_if(is_purchase_or_refund()).alias("money_event_count"),
    )
    unbounded_window = cumulative_window("lag_days").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("event_count").over(cumulative_window("lag_days")) / F.sum(
        "event_count"
    ).over(unbounded_window)
    return counts.withColumn("share_arrived", cumulative_share)


def load_volumes(raw_events: DataFrame, window: DateWindow) -> DataFrame:
    """Compare each hourly load count in the window with the median for that hour over the previous seven days.

    An hour is flagged low or high if it deviates from the median by more than a factor of two and by more
    than four standard deviations, estimated as the square root of the median (Poisson noise). A feed's
    first three days have too little history for a baseline.
    """
    scan_window = _with_lookback_week(raw_events, window)
    by_hour = raw_events.filter(scan_window.covers_instant("loaded_at")).groupBy(
        time_bucket("loaded_at", HOUR).alias("hour")
    )
    first_hour = F.unix_date("event_date").cast("long") * 24
    hourly_counts = (
        scan_window.calendar(raw_events.sparkSession)
        .select(F.explode(F.sequence(first_hour, first_hour + 23)).alias("hour"))
        .join(by_hour.agg(F.count("*").alias("row_count")), "hour", "left")
        .fillna(0)
    )
    trailing_week = (
        Window.partitionBy(F.pmod("hour", F.lit(24)))
        .orderBy("hour")
        .rowsBetween(-7, -1)
    )
    median = F.when(
        F.count("*").over(trailing_week) >= 3,
        F.percentile("row_count", 0.5).over(trailing_week),
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(baseline.isNull(), "unknown")
        .when(
            (row_count - baseline) ** 2 <= 16 * F.greatest(baseline, F.lit(1)), "normal"
        )
        .when(row_count * 2 < baseline, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("normal")
    )
    load_hour = F.timestamp_micros(F.col("hour") * HOUR).alias("load_hour")
    hourly_status = hourly_counts.select(
        load_hour, row_count, median.alias("usual_rows")
    ).withColumn("status", status)
    return hourly_status.filter(window.covers_instant("load_hour"))


def _with_lookback_week(raw_events: DataFrame, window: DateWindow) -> DateWindow:
    """Extend the window with a seven-day lookback, clamped to the feed's first load date."""
    extended_window = window.widened(before=7)
    if not raw_events.filter(
        F.col("loaded_at") < midnight(extended_window.first)
    ).isEmpty():
        return extended_window
    (first_load,) = (
        raw_events.filter(F.col("loaded_at") < midnight(window.first))
        .agg(utc_date(F.min("loaded_at")))
        .first()
    )
    return DateWindow(first_load or window.first, window.last)


def calendar_gaps(
    events: DataFrame, rates: DataFrame, spend: DataFrame, window: DateWindow
) -> DataFrame:
    """Find contiguous date ranges where a currency in use has no exchange rate or a paid channel has no spend record.

    A day is covered if it has a rate or spend record. Each covered day emits any non-empty gaps directly
    before and after it, and each uncovered day contributes its event count to the gap that contains it.
    """
    group_keys = ["gap_kind", "subject"]
    needs_rate = is_purchase_or_refund() & (F.col("currency") != REPORTING_CURRENCY)
    dependent_events = (
        events.filter(is_purchase_or_refund() | is_signup())
        .filter(needs_rate | is_signup())
        .select(
            F.when(needs_rate, "rate").otherwise("spend").alias("gap_kind"),
            F.when(needs_rate, F.col("currency"))
            .otherwise(F.col("channel"))
            .alias("subject"),
            F.col("event_date").alias("day"),
            F.lit(False).alias("covers"),
        )
    )
    rate_coverage = euro_rates(rates).select(
        F.lit("rate"), "currency", "event_date", F.lit(True)
    )
    spend_coverage = spend.select(F.lit("spend"), "channel", "spend_date", F.lit(True))
    daily_coverage = (
        dependent_events.union(rate_coverage)
        .union(spend_coverage)
        .filter(window.covers("day"))
        .groupBy(*group_keys, "day")
        .agg(
            F.max("covers").alias("covered"),
            F.count_if(~F.col("covers")).alias("events"),
        )
    )

    def find_nearest_covered_day(order: Column) -> Column:
        preceding_rows = (
            Window.partitionBy(*group_keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(F.when(F.col("covered"), F.col("day")), ignorenulls=True).over(
            preceding_rows
        )

    needs_coverage = F.when(F.col("gap_kind") == "rate", F.col("events") > 0).otherwise(
        F.col("covered")
    )
    with_gap_bounds = daily_coverage.withColumns(
        {
            "watched": F.max(needs_coverage).over(Window.partitionBy(*group_keys)),
            "since": F.coalesce(
                F.date_add(find_nearest_covered_day(F.asc("day")), 1),
                F.lit(window.first),
            ),
            "until": F.coalesce(
                F.date_sub(find_nearest_covered_day(F.desc("day")), 1),
                F.lit(window.last),
            ),
        }
    )

    def build_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("gap_start"), end.alias("gap_end"))

    since, until = F.col("since"), F.col("until")
    adjacent_gaps = F.array(
        build_gap(since, F.date_sub("day", 1)), build_gap(F.date_add("day", 1), until)
    )
    return (
        with_gap_bounds.filter("watched")
        .select(
            "*",
            F.inline(
                F.when(F.col("covered"), adjacent_gaps).otherwise(
                    F.array(build_gap(since, until))
                )
            ),
        )
        .filter(F.col("gap_start") <= F.col("gap_end"))
        .groupBy(*group_keys, "gap_start", "gap_end")
        .agg(
            F.sum(F.when(F.col("covered"), 0).otherwise(F.col("events"))).alias(
                "affected_events"
            )
        )
    )
