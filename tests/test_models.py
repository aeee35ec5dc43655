"""Tests for the business rules of the silver and gold models, using small datasets."""

import random
from datetime import date

import pytest

from revloom.models import (
    acquisition,
    currency,
    ltv,
    retention,
    revenue,
    subscriptions,
    users,
)
from revloom.period import DateWindow
from revloom.sources.literals import create_local_df
from tests.rows import (
    PERIOD,
    at,
    day,
    euro_amounts,
    event,
    record,
    collect_sorted,
    staged_events,
    staged_rates,
    staged_subscriptions,
    staged_spend,
)


def test_staging_keeps_events_in_window_with_non_null_ids(spark):
    events_df = staged_events(
        spark,
        event("first", None, 1, event_time="2025-12-31T19:00:00-05:00"),
        event("last", "login", 1, event_time="2026-02-11T13:59:59.999999+14:00"),
        event("", "login", 1, event_id="", event_time="  2026-01-09 "),
        event("early", "login", 1, event_time="2026-01-01T00:30:00+01:00"),
        event("late", "login", 1, event_time="2026-02-11"),
        event("unreadable", "login", 1, event_time="2026-01-32"),
        event("no id", "login", 1, event_id=None),
        event(None, "login", 1),
    )
    assert collect_sorted(events_df, "user_id", "event_date") == [
        ("", day(9)),
        ("first", day(1)),
        ("last", day(41)),
    ]


def test_staging_applies_channel_and_currency_defaults(spark):
    events_df = staged_events(
        spark,
        event(
            "a", "purchase", 1, acquisition_channel=None, currency=None, amount="oops"
        ),
        event("b", "purchase", 1, acquisition_channel=" ", currency=" ", amount=" 5 "),
        event("c", "purchase", 1, acquisition_channel=" Search\t", currency=" gbp "),
    )
    assert collect_sorted(events_df, "user_id", "channel", "currency", "amount") == [
        ("a", "unknown", "USD", None),
        ("b", "", "USD", 5.0),
        ("c", "Search\t", "GBP", None),
    ]


def test_event_deduplication_keeps_lowest_amount(spark):
    duplicates = [
        event("a", "purchase", 1, event_id="e", amount=amount)
        for amount in (None, "10", "9", "9")
    ]
    tz_offset_duplicate = event(
        "a",
        "purchase",
        1,
        event_id="e",
        amount="11",
        event_time="2026-01-01 13:00:00+01:00",
    )
    null_type_duplicates = [event("a", None, 1, event_id="e")] * 2
    events_df = staged_events(
        spark, *duplicates, tz_offset_duplicate, *null_type_duplicates
    )
    assert collect_sorted(events_df, "event_type", "amount") == [
        ("purchase", 9.0),
        (None, None),
    ]


def test_open_subscriptions_get_sentinel_end_date_and_no_default_currency(spark):
    subscriptions_df = staged_subscriptions(
        spark,
        record("s", "a", 1, currency=None, end_date="never", start_date="soon"),
        record("t", "a", 1, currency=" usd ", end_date="2026-01-20", price="12"),
        record("t", "a", 1, currency="usd", price="13"),
    )
    assert collect_sorted(
        subscriptions_df,
        "subscription_id",
        "currency",
        "price",
        "start_date",
        "end_date",
    ) == [
        ("s", None, 10.0, None, date(9999, 12, 31)),
        ("t", "USD", 12.0, day(1), day(20)),
    ]


def test_duplicate_spend_is_deduplicated_not_summed(spark):
    spend_rows = [
        ("2026-01-08", "Search", "15.5"),
        ("2026-01-08", " Search", "-5"),
        ("2026-01-08", "search", "-5"),
    ]
    spend_df = staged_spend(
        spark, *spend_rows, ("2026-01-08", None, "1"), ("2026-01-09", "Search", "n/a")
    )
    assert collect_sorted(spend_df) == [
        (day(8), "Search", 15.5, day(42)),
        (day(8), "search", -5.0, day(42)),
    ]


def test_missing_exchange_rate_yields_null_unless_forward_filled(spark):
    events_df = staged_events(
        spark,
        *(event("a", "purchase", n, amount="10", currency="USD") for n in (1, 2, 4)),
    )
    rates = [("2026-01-02", "USD", "EUR", rate) for rate in ("0.8", "0.9")] + [
        ("2026-01-04", "USD", "GBP", "2")
    ]
    assert collect_sorted(
        euro_amounts(events_df, *rates), "event_date", "amount_in_euros"
    ) == [
        (day(1), None),
        (day(2), 9.0),
        (day(4), None),
    ]
    filled_df = currency.amounts_at_last_known_rate(
        events_df, staged_rates(spark, *rates), PERIOD
    )
    assert collect_sorted(filled_df, "event_date", "rate_date", "amount_in_euros") == [
        (day(1), None, None),
        (day(2), day(2), 9.0),
        (day(4), day(2), 9.0),
    ]


def test_null_tax_purchases_are_excluded_from_net_revenue_but_included_in_ltv(spark):
    amounts_df = euro_amounts(
        staged_events(
            spark,
            event("a", "purchase", 1, amount="100", tax="20"),
            event("a", "purchase", 1, amount="50"),
            event("a", "refund", 1, amount="30", tax="5"),
            event("a", "purchase", 2, amount="7"),
        )
    )
    assert collect_sorted(revenue.daily_revenue_gross(amounts_df)) == [
        (day(1), 150.0),
        (day(2), 7.0),
    ]
    assert collect_sorted(revenue.daily_revenue_net(amounts_df), "net_revenue") == [
        (50.0,),
        (None,),
    ]
    assert collect_sorted(
        revenue.daily_revenue_net(amounts_df, unknown_tax_is_zero=True), "net_revenue"
    ) == [(7.0,), (100.0,)]
    assert collect_sorted(ltv.final_ltv(amounts_df)) == [("a", 107.0)]


def test_user_is_new_only_on_first_event_date(spark):
    events_df = staged_events(
        spark, event("a", None, 3), event("a", "login", 3), event("a", "signup", 4)
    )
    assert collect_sorted(users.daily_active_users(events_df)) == [
        ("a", day(3), day(3), 1),
        ("a", day(4), day(3), 0),
    ]
    existing_users_df = create_local_df(
        spark, [("a", day(1))], "user_id string, first_event_date date"
    )
    assert (
        collect_sorted(
            users.daily_active_users(events_df, existing_users_df),
            "first_event_date",
            "is_new_user",
        )
        == [(day(1), 0)] * 2
    )


def test_mrr_daily_has_one_row_per_record_and_covered_day(spark):
    subscriptions_df = staged_subscriptions(
        spark,
        record("open", "a", 9),
        record(
            "short",
            "a",
            9,
            start_date="2026-01-03",
            end_date="2026-01-03",
            status="canceled",
        ),
        record("reversed", "a", 9, start_date="2026-01-04", end_date="2026-01-02"),
        record("unstarted", "a", 9, start_date=None),
    )
    window = DateWindow(day(2), day(5))
    assert collect_sorted(
        subscriptions.mrr_daily(subscriptions_df, window), "subscription_id", "date_day"
    ) == [
        ("open", day(2)),
        ("open", day(3)),
        ("open", day(4)),
        ("open", day(5)),
        ("short", day(3)),
    ]


def test_each_signup_starts_retention_window_through_day_28(spark):
    events_df = staged_events(
        spark,
        *(
            event("on day 28", event_type, n)
            for event_type, n in [("signup", 5), ("login", 33)]
        ),
        *(
            event("on day 29", event_type, n)
            for event_type, n in [("login", 2), ("signup", 5), ("login", 34)]
        ),
        *(event("thrice", "signup", n) for n in (5, 11, 12)),
    )
    assert collect_sorted(retention.weekly_cohort_retention(events_df)) == [
        (day(5), 1.0, 0.33, None, None, 0.33),
        (day(12), 1.0, None, None, None, None),
    ]


@pytest.mark.parametrize("weeks", [0, 4, 9, 20])
def test_multi_month_retention_matches_reference_implementation(spark, weeks):
    rng = random.Random(weeks)
    user_ids = [None, *"abcdefghijklmno"]
    event_types = ["signup", "login", None]
    rows = [
        (rng.choice(user_ids), rng.choice(event_types), rng.randrange(300))
        for _ in range(500)
    ]
    cohorts = {}
    for user, _, signup_day in (row for row in rows if row[1] == "signup"):
        retained = cohorts.setdefault(
            day(signup_day - day(signup_day).weekday()),
            [set() for _ in range(weeks + 1)],
        )
        for active_user, _, active_day in rows:
            if active_user == user and 0 <= active_day - signup_day <= 7 * weeks:
                retained[(active_day - signup_day) // 7].add(user)
    expected = [
        (
            cohort_week,
            *(
                (200 * len(week_users) // len(retained[0]) + 1) // 2 / 100 or None
                for week_users in retained
            ),
        )
        for cohort_week, retained in sorted(cohorts.items())
    ]
    event_rows = [
        (user, event_type, day(day_number)) for user, event_type, day_number in rows
    ]
    events_df = create_local_df(
        spark, event_rows, "user_id string, event_type string, event_date date"
    )
    assert (
        collect_sorted(retention.weekly_cohort_retention(events_df, weeks)) == expected
    )
    cohort_window = DateWindow(day(42), day(200))
    assert collect_sorted(
        retention.compute_cohort_retention(events_df, cohort_window, weeks)
    ) == [row for row in expected if row[0] in cohort_window]


def test_cac_attributes_users_to_first_event_date_and_first_signup_channel(spark):
    events_df = staged_events(
        spark,
        event("a", "login", 1),
        event("a", "signup", 2, acquisition_channel="Search"),
        event("a", "signup", 3, acquisition_channel="Email"),
        *(event(user, "signup", 1, acquisition_channel="Search") for user in "bbc"),
        event("never signs up", "login", 1, acquisition_channel="Search"),
    )
    spend_df = staged_spend(
        spark, ("2026-01-01", "Search", "200"), ("2026-01-02", "Search", "-5")
    )
    assert collect_sorted(
        acquisition.cac_by_channel(
            spend_df, events_df, users.users_first_event(events_df)
        )
    ) == [
        (day(1), "Search", 3, 200.0, 66.6667),
        (day(2), "Search", None, 0.0, None),
    ]


def test_ltv_is_carried_forward_from_opening_balance(spark):
    events_df = staged_events(
        spark,
        event("old", "refund", 3, amount="8"),
        event("new", "purchase", 3, amount="unreadable"),
        event("new", "signup", 9, acquisition_channel="Search"),
    )
    opening_balance_df = spark.sql("select 'old' as user_id, 5.00 as ltv")
    sales_df = ltv.union_signups(euro_amounts(events_df), events_df)
    assert collect_sorted(
        ltv.ltv_per_user(sales_df, DateWindow(day(2), day(4)), opening_balance_df)
    ) == [
        ("new", "Search", day(3), 0.0),
        ("new", "Search", day(4), 0.0),
        ("old", "unknown", day(2), 5.0),
        ("old", "unknown", day(3), -3.0),
        ("old", "unknown", day(4), -3.0),
    ]


def test_ltv_cac_ratio_is_null_when_cac_is_zero_or_missing(spark):
    ltv_df = spark.sql(
        "values ('paid', -0.25), ('paid', 0.20), ('free', 1.00), ('organic', 1.00) t(channel, ltv)"
    )
    cac_df = spark.sql(
        "values ('paid', 2.0000), ('free', 0.0000), ('unused', 1.0000)"
    ).toDF("channel", "cac")
    dated_dfs = (
        df.selectExpr("*", "date'2026-01-01' as event_date") for df in (ltv_df, cac_df)
    )
    assert collect_sorted(
        acquisition.ltv_cac_ratio(*dated_dfs), "channel", "ltv_cac_ratio"
    ) == [
        ("free", None),
        ("organic", None),
        ("paid", -0.03),
    ]


def test_active_intervals_use_latest_record_per_day(spark):
    subscriptions_df = staged_subscriptions(
        spark,
        record("s", "a", 2),
        record("s", "a", at(5, 8)),
        record("s", "a", at(5, 9), status="past_due"),
        record("s", "a", 7, end_date="2026-01-08"),
    )
    intervals_df = subscriptions.active_intervals(subscriptions_df, day(30))
    assert collect_sorted(intervals_df, "runs_from", "runs_to") == [
        (day(2), day(4)),
        (day(7), day(8)),
    ]
