"""Test boundary conditions and tie-breaking in the analytics reports using small inputs."""

from datetime import timedelta

import pytest

from revloom.analytics import (
    attribution,
    engagement,
    links,
    revenue,
    subscriptions,
    value,
)
from revloom.models.users import users_first_event
from revloom.period import DateWindow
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

TICK = timedelta(microseconds=1)


def test_session_continues_across_midnight_and_exact_30_minute_gap(spark):
    events_df = staged_events(
        spark,
        event("a", "login", at(1, 23.5), event_id="1", page=None),
        event("a", "login", at(1, 23.5), event_id="2", page="/"),
        event("a", "purchase", at(2), page="/cart"),
        event("a", "login", at(2, 0.5) + TICK, page="/again"),
    )
    assert collect_sorted(engagement.user_sessions(events_df)) == [
        ("a", at(1, 23.5), at(2), 3, 1, None),
        ("a", at(2, 0.5) + TICK, at(2, 0.5) + TICK, 1, 0, "/again"),
    ]


def test_rolling_active_users_uses_7_and_28_day_windows(spark):
    active_users_df = engagement.rolling_active_users(
        staged_events(spark, event("a", "login", 1), event("a", None, 3)), PERIOD
    )
    counts = collect_sorted(active_users_df, "event_date", "dau", "wau", "mau")
    assert [sum(row[column] for row in counts) for column in (1, 2, 3)] == [2, 9, 30]


def test_funnel_uses_lower_median_time_to_purchase(spark):
    signups = [event(user, "signup", at(2)) for user in "abc"]
    purchase_delays = [("a", 1), ("a", 1), ("b", 2), ("b", 3), ("c", -1)]
    purchases = [
        event(user, "purchase", at(2, hours)) for user, hours in purchase_delays
    ]
    funnel_df = engagement.signup_to_purchase_funnel(
        staged_events(spark, *signups, *purchases)
    )
    assert collect_sorted(funnel_df) == [("unknown", 3, 2, 1, 2 / 3, 3600)]


def test_attribution_lookback_starts_exactly_7_days_before_purchase(spark):
    touchpoints = [
        (at(1) - TICK, "Stale"),
        (at(1), "Search"),
        (at(4), "Search"),
        (at(8), "Video"),
        (at(8), "Email"),
    ]
    events_df = staged_events(
        spark,
        *(
            event("a", "login", timestamp, acquisition_channel=channel)
            for timestamp, channel in touchpoints
        ),
        event("a", "purchase", at(8), amount="100"),
        event("b", "purchase", at(8), amount="7"),
    )
    assert collect_sorted(
        attribution.revenue_attribution(events_df, euro_amounts(events_df))
    ) == [
        ("Email", 0, 100, 25),
        ("Search", 100, 0, 50),
        ("Video", 0, 0, 25),
        ("unknown", 7, 7, 7),
    ]


def test_removal_effect_is_null_without_conversions(spark):
    events_df = staged_events(
        spark, *(event("a", "login", n, acquisition_channel="start") for n in (1, 2))
    )
    assert collect_sorted(attribution.markov_attribution(events_df)) == [
        ("start", 2, None, None)
    ]


def test_refund_matching_prefers_purchase_by_same_user(spark):
    refunds = [
        ("b", 9, "p"),
        ("b", 2, "p"),
        ("c", 9, "p"),
        ("d", 9, "gone"),
        ("e", 9, ""),
    ]
    events_df = staged_events(
        spark,
        *(
            event(user, "purchase", n, event_id=purchase_id)
            for user, n, purchase_id in [("a", 1, "p"), ("b", 3, "p"), ("e", 1, "")]
        ),
        *(
            event(user, "refund", n, refers_to_event_id=purchase_id)
            for user, n, purchase_id in refunds
        ),
    )
    matched_df = revenue.match_refunds(events_df, staged_rates(spark))
    assert collect_sorted(
        matched_df, "user_id", "outcome", "purchase_user_id", "refunds_of_purchase"
    ) == [
        ("b", "before_purchase", "b", 2),
        ("b", "matched", "b", 2),
        ("c", "other_user", "a", 1),
        ("d", "no_purchase", None, None),
        ("e", "no_reference", None, None),
    ]


def test_revenue_without_direct_rate_uses_cross_rate(spark):
    sales = [(1, "CHF"), (2, "CHF"), (1, "USD"), (1, "EUR")]
    events_df = staged_events(
        spark,
        *(
            event("a", "purchase", n, amount="10", tax="1", currency=c)
            for n, c in sales
        ),
    )
    rates = [
        ("2026-01-01", "USD", "EUR", "0.9"),
        *((str(day(n)), "CHF", "USD", "1.2") for n in (1, 2)),
    ]
    missing_rate_df = revenue.revenue_without_rate(
        euro_amounts(events_df, *rates), staged_rates(spark, *rates)
    )
    assert collect_sorted(missing_rate_df) == [
        (day(1), "CHF", "USD", 1.08, 1, 10.8, 9.72),
        (day(2), "CHF", None, None, 1, None, None),
    ]


def test_ltv_ties_are_split_across_deciles(spark):
    events_df = staged_events(
        spark,
        *(event(f"u{n}", "purchase", 1, amount="5" if n else "9") for n in range(15)),
    )
    deciles = collect_sorted(
        value.ltv_deciles(euro_amounts(events_df)), "decile", "users", "total_ltv"
    )
    assert deciles == [(1, 2, 14.0)] + [
        (n, 1 + n % 2, 5.0 + 5 * (n % 2)) for n in range(2, 11)
    ]


def test_later_refund_does_not_reset_cac_payback(spark):
    events_df = staged_events(
        spark,
        event("a", "signup", 1, acquisition_channel="Search"),
        event("a", "purchase", 4, amount="30"),
        event("a", "refund", 6, amount="25"),
    )
    spend_df = staged_spend(spark, ("2026-01-01", "Search", "30"))
    payback_df = value.cac_payback(
        events_df,
        users_first_event(events_df),
        euro_amounts(events_df),
        spend_df,
        PERIOD,
    )
    assert collect_sorted(payback_df) == [(day(1), "Search", 1, 30, 5, 3)]


def test_duplicate_purchase_id_links_accounts_only_when_refunded(spark):
    events_df = staged_events(
        spark,
        *(
            event(user, "purchase", 1, event_id=purchase_id, amount="1")
            for user, purchase_id in ["ap", "bp", "cq", "dq"]
        ),
        event("e", "refund", 2, refers_to_event_id="q"),
    )
    subscriptions_df = staged_subscriptions(
        spark, record("family", "e", 1), record("family", "f", 1)
    )
    linked_df = links.linked_account_ltv(
        events_df, subscriptions_df, euro_amounts(events_df)
    )
    assert collect_sorted(linked_df) == [
        ("a", "a", 1, 1),
        ("b", "b", 1, 1),
        *((user, "c", 4, 2) for user in "cdef"),
    ]


@pytest.mark.parametrize("max_unsliced", [1, 100])
def test_reverting_to_previous_status_creates_new_version(spark, max_unsliced):
    statuses = ["active", "active", None, None, "active"]
    updates = (
        record("s", "a", n, status=status) for n, status in enumerate(statuses, 1)
    )
    history_df = subscriptions.status_history(
        staged_subscriptions(spark, *updates, record("t", "a", 2)), max_unsliced
    )
    assert collect_sorted(
        history_df, "version_number", "status", "valid_from", "valid_to"
    ) == [
        (1, "active", at(1, 12), at(3, 12)),
        (1, "active", at(2, 12), None),
        (2, None, at(3, 12), at(5, 12)),
        (3, "active", at(5, 12), None),
    ]


def test_all_mrr_movement_types_and_resulting_retention(spark):
    prices = {2: "10", 3: "15", 4: "6", 5: "0", 7: "8"}
    subscriptions_df = staged_subscriptions(
        spark, *(record("s", "a", n, price=price) for n, price in prices.items())
    )
    calendar = DateWindow(day(2), day(7))
    assert collect_sorted(
        subscriptions.mrr_movements(subscriptions_df, calendar).drop("currency")
    ) == [
        (day(2), 0, 10, 0, 0, 0, 0, 10),
        (day(3), 10, 0, 0, 5, 0, 0, 15),
        (day(4), 15, 0, 0, 0, 9, 0, 6),
        (day(5), 6, 0, 0, 0, 0, 6, 0),
        (day(7), 0, 0, 8, 0, 0, 0, 8),
    ]
    retention_df = subscriptions.revenue_retention(subscriptions_df, calendar)
    daily_rows = collect_sorted(
        retention_df, "date_day", "paying_customers", "net_retention", "gross_retention"
    )
    assert [row[1:] for row in daily_rows] == [
        (1, 1.0, 1.0),
        (1, 1.5, 1.0),
        (1, 0.6, 0.6),
        (0, 0.0, 0.0),
        (0, 0.0, 0.0),
        (1, 0.8, 0.8),
    ]


def test_trial_outcome_is_first_activation_or_cancellation_after_trial(spark):
    histories = {
        "converts": ["trialing", "past_due", "active", "canceled"],
        "is lost": ["trialing", "canceled", "active"],
        "is undecided": ["active", "trialing", "trialing"],
    }
    records = (
        record(subscription_id, "a", day_number, status=status)
        for subscription_id, history in histories.items()
        for day_number, status in enumerate(history, 5)
    )
    trials_df = subscriptions.trial_conversion(staged_subscriptions(spark, *records))
    assert collect_sorted(trials_df) == [(day(5), "basic", 3, 1, 1, 1, 0.5, 2.0)]


def test_subscriptions_overlap_if_they_share_one_day(spark):
    day_ranges = {
        "first": (1, 5),
        "touching": (5, 9),
        "inside": (7, 7),
        "apart": (10, 12),
    }
    records = (
        record(
            subscription_id,
            "a",
            1,
            start_date=str(day(start_day)),
            end_date=str(day(end_day)),
        )
        for subscription_id, (start_day, end_day) in day_ranges.items()
    )
    overlaps_df = subscriptions.find_overlapping_subscriptions(
        staged_subscriptions(spark, *records, record("free", "a", 1, price="0"))
    )
    assert collect_sorted(
        overlaps_df, "subscription_id", "overlap_count", "first_shared_day"
    ) == [
        ("first", 1, day(5)),
        ("inside", 1, day(7)),
        ("touching", 2, day(5)),
    ]
