"""Compare reports on a small synthetic dataset with hand-calculated values.

User a signs up through Search on Monday 5 January, makes a 100 USD purchase and is refunded 10 EUR. User b
logs in first, signs up a week later and makes a 30 EUR purchase with null tax. User c makes a purchase on
the last day, which has no exchange rate.
"""

import pytest

from revloom.cli import all_queries
from revloom.functions.dates import OPEN_END
from revloom.sources.bronze import SCHEMAS
from tests import awkward
from tests.comparing import computed_ahead
from tests.rows import at, day, event, record, collect_sorted

TABLES = {
    "raw_events": [
        event("a", "signup", 5, event_id="s1", acquisition_channel="Search"),
        event(
            "a", "purchase", 6, event_id="p1", amount="100", tax="20", currency="USD"
        ),
        event(
            "a",
            "purchase",
            6,
            event_id="p1",
            amount="100",
            tax="20",
            currency="USD",
            loaded_at=at(8),
        ),
        event("a", "refund", 20, event_id="r1", amount="10"),
        event("b", "login", 4, event_id="twice", loaded_at=at(6)),
        event("b", "signup", 12, event_id="s2", acquisition_channel="Search"),
        event("b", "purchase", 16, event_id="twice", amount="30"),
        event("c", "purchase", 41, event_id="p3", amount="8", currency="USD"),
        event(None, "login", 5),
        event("a", "login", 5, event_id=None),
        event("a", "login", 5, event_time="yesterday"),
        event("a", "login", 50),
    ],
    "raw_subscriptions": [
        record("s", "a", 5, start_date="2026-01-05"),
        record(
            "s",
            "a",
            8,
            start_date="2026-01-05",
            end_date="2026-01-07",
            status="canceled",
        ),
        record(
            "t",
            "b",
            39,
            start_date="2026-02-08",
            plan_id="pro",
            price="20",
            currency="USD",
        ),
    ],
    "marketing_spend": [
        ("2026-01-04", "Search", "10"),
        ("2026-01-05", "Search", "30"),
        ("2026-01-05", "Search", "5"),
        ("2026-01-06", "Search", "-4"),
        ("2026-01-05", "Email", "6"),
    ],
    "currency_rates": [("2026-01-06", "USD", "EUR", "0.5")] * 2,
    "spend_files": [
        (1, "first.csv", "header\n2026-01-05,Search,50\n2026-01-07,Search,9"),
        (
            2,
            "second.csv",
            "header\n2026-01-05,Search,2\n2026-01-05,Search,1\n2026-01-04,Search,n/a",
        ),
    ],
    "rate_files": [
        (1, "first.csv", "header\n2026-01-06,USD,EUR,0.9"),
        (2, "second.csv", "header\n2026-01-06,USD,EUR,0.6\n2026-02-10,USD,EUR,0.25"),
    ],
}

# Query name -> (filter predicate, columns to select or "" for all, expected rows).
EXAMPLES = {
    "revenue_rollup": (
        "depth < 2 or week_start = '2026-02-09'",
        "",
        [
            (0, None, None, None, 3, 1, 3, 80, 10, 1),
            (1, day(5), None, None, 1, 0, 1, 50, 0, 0),
            (1, day(12), None, None, 1, 0, 1, 30, 0, 0),
            (1, day(19), None, None, 0, 1, 0, 0, 10, 0),
            (1, day(40), None, None, 1, 0, 1, 0, 0, 1),
            (2, day(40), "unknown", None, 1, 0, 1, 0, 0, 1),
            (3, day(40), "unknown", "USD", 1, 0, 1, 0, 0, 1),
        ],
    ),
    "restate_revenue_for_new_rates": (
        "true",
        "",
        [(day(6), "USD", 0.5, 0.6, 1, 10, 8), (day(41), "USD", None, 0.25, 1, 2, 0)],
    ),
    "daily_kpi_summary": (
        "active_users > 0 or event_date = '2026-01-07'",
        "",
        [
            (day(4), 1, 1, 0, 0, 0, 10, 0, 10, 0),
            (day(5), 1, 1, 0, 0, 0, 36, 0, 36, 0),
            (day(6), 1, 0, 1, 50, 40, 0, 40, None, 40),
            (day(7), 0, 0, 0, 0, 0, 0, None, None, 40),
            (day(12), 1, 0, 0, 0, 0, 0, 0, None, 40),
            (day(16), 1, 0, 1, 30, 0, 0, 0, None, 40),
            (day(20), 1, 0, 0, 0, -10, 0, -10, None, 30),
            (day(41), 1, 1, 1, 0, 0, 0, 0, 0, 30),
        ],
    ),
    "weekly_growth_accounting": (
        "true",
        "",
        [
            (day(-2), 1, 1, 0, 0, 0),
            (day(5), 1, 1, 0, 0, 1),
            (day(12), 1, 0, 0, 1, 1),
            (day(19), 1, 0, 0, 1, 1),
            (day(26), 0, 0, 0, 0, 1),
            (day(33), 0, 0, 0, 0, 0),
            (day(40), 1, 1, 0, 0, 0),
        ],
    ),
    "retention_by_channel": (
        "week_number in (0, 2, 4)",
        "",
        [
            ("Search", day(5), 0, 1, 1, 1),
            ("Search", day(5), 2, 1, 1, 1),
            ("Search", day(5), 4, 1, 0, 0),
            ("Search", day(12), 0, 1, 1, 1),
            ("Search", day(12), 2, 1, 0, 0),
        ],
    ),
    "cohort_ltv_curve": (
        "age_days in (1, 15, 36, 37)",
        "cohort_week age_days users total_ltv",
        [
            (day(5), 1, 1, 40),
            (day(5), 15, 1, 30),
            (day(5), 36, 1, 30),
            (day(12), 1, 1, 0),
            (day(12), 15, 1, 30),
        ],
    ),
    "channel_unit_economics": (
        "true",
        "",
        [("Email", 0, 0, 6, None, None, None), ("Search", 2, 60, 40, 30, 20, 1.5)],
    ),
    "mrr_by_plan_in_euros": (
        "true",
        "",
        [
            *((day(n), "basic", 1, 10, 0) for n in (5, 6, 7)),
            *((day(n), "pro", 1, 10, 0) for n in (39, 40)),
        ],
    ),
    "subscription_survival": (
        "age_days > 0",
        "",
        [
            ("basic", 1, 1, 0, 1),
            ("basic", 2, 1, 1, 0),
            ("pro", 1, 1, 0, 1),
            ("pro", 2, 1, 0, 1),
        ],
    ),
    "revenue_by_subscriber_state": (
        "true",
        "",
        [
            (day(6), True, "basic", "active", 1, 1, 50),
            (day(16), False, None, None, 1, 1, 30),
            (day(41), False, None, None, 1, 1, 0),
        ],
    ),
    "spend_response_by_channel": (
        "true",
        "",
        [
            ("Email", 1, None, None, None, None),
            ("Search", 3, *map(pytest.approx, (1 / 35, 2 / 7, 4 / 7, 35))),
        ],
    ),
    "source_calendar_gaps": (
        "true",
        "",
        [
            ("rate", "USD", day(1), day(5), 0),
            ("rate", "USD", day(7), day(41), 1),
            ("spend", "Email", day(1), day(4), 0),
            ("spend", "Email", day(6), day(41), 0),
            ("spend", "Search", day(1), day(3), 0),
            ("spend", "Search", day(7), day(41), 1),
        ],
    ),
    "staging_loss_report": (
        "true",
        "",
        [
            *(
                (day(5), outcome, 1)
                for outcome in ("bad_time", "kept", "no_event_id", "no_user_id")
            ),
            (day(6), "kept", 2),
            (day(8), "repeat", 1),
            *((day(n), "kept", 1) for n in (12, 16, 20, 41)),
            (day(50), "outside_window", 1),
        ],
    ),
    "late_arrival_profile": ("true", "", [(0, 6, 4, 6 / 7), (2, 1, 0, 1)]),
    "check_unique_event_ids": ("true", "", [("twice", 2, 1, 2, at(4, 12), at(16, 12))]),
    "check_unique_combinations": (
        "true",
        "source_table n_records n_versions",
        [("currency_rates", 2, 1), ("marketing_spend", 2, 2)],
    ),
    "ltv_revenue_days": (
        "true",
        "",
        [
            ("a", day(6), 40, 40, day(19)),
            ("a", day(20), -10, 30, OPEN_END),
            ("b", day(16), 30, 30, OPEN_END),
            ("c", day(41), 0, 0, OPEN_END),
        ],
    ),
    "merge_staged_events": (
        "event_type != 'signup'",
        "event_id event_date delivery",
        [
            ("p1", day(6), 1),
            ("p3", day(41), 3),
            ("r1", day(20), 2),
            ("twice", day(16), 2),
        ],
    ),
    "merge_marketing_spend": (
        "true",
        "",
        [
            (day(4), "Search", 10, 10, None),
            (day(5), "Email", 6, 6, None),
            (day(5), "Search", 2, 30, 2),
            (day(6), "Search", -4, -4, None),
            (day(7), "Search", 9, None, 1),
        ],
    ),
    "insert_new_users": (
        "true",
        "",
        [("a", day(5), 1, True), ("b", day(4), 1, True), ("c", day(41), 2, False)],
    ),
    "retention_incremental_merge": (
        "run_number < 3",
        "run_number cohort_week week_0 week_2 rewritten",
        [
            (1, day(5), 1, None, True),
            (1, day(12), 1, None, True),
            (2, day(5), 1, 1, True),
            (2, day(12), 1, None, True),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    column_names = {
        table: [column.split()[0] for column in SCHEMAS[table].split(",")]
        for table in TABLES
    }
    tables = {
        table: [dict(zip(column_names[table], row)) for row in rows]
        for table, rows in TABLES.items()
    }
    input_dir = awkward.write(tmp_path_factory.mktemp("worked"), tables)

    def run_query(name):
        condition, columns, _ = EXAMPLES[name]
        return collect_sorted(
            all_queries()[name](spark, input_dir).filter(condition), *columns.split()
        )

    with computed_ahead(request, run_query, "name") as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_values(results, name):
    assert results[name,].result() == EXAMPLES[name][2]
