"""Test that data quality checks and reconciliations detect injected errors."""

import pytest
from pyspark.sql import functions as F

from revloom.models import ltv, retention, revenue
from revloom.period import DateWindow
from revloom.quality import audits, checks, reconcile, suite
from revloom.sources.literals import create_local_df
from tests.rows import (
    PERIOD,
    at,
    day,
    euro_amounts,
    event,
    record,
    collect_sorted,
    source,
    staged_events,
    staged_subscriptions,
)


def test_generic_checks_return_failing_rows(spark):
    df = create_local_df(
        spark,
        [("a", 1), ("a", -1), (None, None), (None, 2), ("b", 3)],
        "key string, value int",
    )
    assert collect_sorted(checks.null_rows(df, "value")) == [(None, None)]
    assert collect_sorted(checks.duplicate_keys(df, ["key"])) == [("a", 2), (None, 2)]
    assert collect_sorted(checks.rule_violations(df, F.col("value") > 0)) == [("a", -1)]


def test_table_comparison_is_symmetric_and_counts_duplicates(spark):
    left = create_local_df(spark, [(1,), (1,), (None,), (2,)], "value int")
    right = create_local_df(spark, [(1,), (None,), (3,)], "value int")
    assert collect_sorted(checks.unmatched_rows(left, right)) == [(1,), (2,), (3,)]
    assert collect_sorted(checks.count_differences(left, right, "left", "right")) == [
        (1, 2, 1),
        (2, 1, 0),
        (3, 0, 1),
    ]


def test_suite_counts_failures_per_data_test(spark):
    snapshots = [
        ("a", day(1)),
        ("a", day(1)),
        ("a", day(1)),
        ("a", day(2)),
        (None, day(1)),
        (None, day(2)),
    ]
    tables = {
        "ltv_per_user": create_local_df(
            spark, snapshots, "user_id string, event_date date"
        ),
        "cac_by_channel": spark.sql(
            "values (3.3333, 10d, 3), (3.3, 10d, 3), (null, 10d, null)"
        ).toDF("cac", "spend", "new_user_count"),
    }
    assert {
        result.test: result.failures for result in suite.run_tests(tables, list(tables))
    } == {
        "expression": 1,
        "not_null": 2,
        "unique_combination": 1,
    }


def test_audits_return_failing_rows(spark):
    tables = {name: source(spark, name) for name in audits.REQUIRED_FIELDS} | {
        "raw_events": source(
            spark, "raw_events", event(None, "login", 1), event("", "signup", 1)
        ),
        "amounts_to_euros": euro_amounts(
            staged_events(spark, event("a", "purchase", 1, amount="1", tax="2"))
        ),
        "stage_subscriptions": staged_subscriptions(
            spark, record("s", "a", 1, price=None)
        ),
        "cac_by_channel": spark.sql(
            "select 1.0 as cac, 1d as spend, 1 as new_user_count"
        ),
    }
    assert collect_sorted(
        audits.required_value_violations(tables)["raw_events.user_id"], "event_type"
    ) == [("login",)]
    assert [
        rule for rule, df in audits.row_rule_violations(tables).items() if df.count()
    ] == ["tax_within_amount"]


def test_ltv_reconciliation_has_one_cent_tolerance(spark):
    events = staged_events(
        spark,
        *(event(user, "purchase", 1, amount="10") for user in ("0.00", "0.01", "-0.02"))
    )
    amounts = euro_amounts(events)
    ltv_error = F.when(
        F.col("event_date") == PERIOD.last, F.col("user_id").cast("decimal(3,2)")
    ).otherwise(99)
    snapshots = ltv.ltv_per_user(ltv.union_signups(amounts, events), PERIOD).withColumn(
        "ltv", F.col("ltv") + ltv_error
    )
    mismatches = reconcile.ltv_mismatches(snapshots, amounts)
    assert collect_sorted(mismatches) == [("-0.02", 9.98, 10.0)]
    assert not reconcile.report_check("lifetime value", mismatches)


def test_incorrect_week_0_retention_fails_reconciliation(spark):
    events = staged_events(spark, event("a", "signup", 1), event("b", "signup", 5))
    incorrect_week_0 = F.when(F.col("cohort_week") == day(5), F.expr("0.98")).otherwise(
        F.col("week_0")
    )
    recount = reconcile.week0_recount(
        retention.weekly_cohort_retention(events).withColumn(
            "week_0", incorrect_week_0
        ),
        events,
    )
    assert collect_sorted(recount, "diff", "failed") == [(0.0, False), (0.02, True)]


def test_missing_net_revenue_is_reported_as_unexplained(spark):
    untaxed = event("a", "purchase", 1, amount="10")
    taxed = event("a", "purchase", 2, amount="6", tax="1")
    events = staged_events(spark, untaxed, taxed)
    amounts = euro_amounts(events)
    window = DateWindow(day(1), day(3))
    net_revenue = revenue.daily_revenue_net(amounts).filter(
        F.col("event_date") != day(2)
    )
    snapshots = ltv.ltv_per_user(ltv.union_signups(amounts, events), window)
    reconciliation = reconcile.net_revenue_against_ltv(
        net_revenue, snapshots, amounts, window
    )
    assert collect_sorted(
        reconciliation, "event_date", "untaxed_amount", "unexplained"
    ) == [
        (day(1), 10, 0),
        (day(2), 0, 5),
        (day(3), 0, 0),
    ]


def test_volume_audit_flags_outage_and_duplicate_load(spark):
    counts = [30, 34, 28, 0, 31, 70, 55]
    raw_df = source(
        spark,
        "raw_events",
        *(
            event("a", None, n)
            for n, count in enumerate(counts, 1)
            for _ in range(count)
        )
    )
    hourly_volumes = audits.load_volumes(raw_df, DateWindow(day(1), day(7)))
    assert hourly_volumes.count() == 7 * 24
    assert collect_sorted(hourly_volumes.filter("status in ('low', 'high')")) == [
        (at(4, 13), 0, 30, "low"),
        (at(6, 13), 70, 30, "high"),
    ]


@pytest.mark.parametrize("first", [3, 6, 10])
def test_volume_audit_for_short_window_matches_full_period(spark, first):
    counts = [30, 34, 0, 28, 31, 70, 29, 33, 30, 90, 2]
    raw_df = source(
        spark,
        "raw_events",
        *(
            event("a", None, n)
            for n, count in enumerate(counts, 1)
            for _ in range(count)
        )
    )
    window = DateWindow.of(day(first))
    full_df = audits.load_volumes(raw_df, DateWindow(day(1), day(11)))
    assert collect_sorted(audits.load_volumes(raw_df, window)) == collect_sorted(
        full_df.filter(window.covers_instant("load_hour"))
    )


def test_invalid_event_reports_first_failed_rule(spark):
    raw_df = source(
        spark,
        "raw_events",
        event(None, "purchase", 1, event_time="soon"),
        event("a", "purchase", 99),
        event("a", "refund", 1, amount="5", tax="five"),
        event("a", "purchase", 1, amount="5"),
        event("a", "login", 1, amount="five"),
    )
    assert collect_sorted(
        audits.invalid_events(raw_df, PERIOD), "fault", "is_dropped"
    ) == [
        ("bad_tax", False),
        ("no_user_id", True),
        ("outside_window", True),
    ]
