"""Test streaming jobs with a restart for each input file and micro-batch replay after a failure."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from revloom.period import DateWindow
from revloom.sources.deliveries import stream_lines
from revloom.sources.literals import create_local_df
from revloom.sources.tables import Table
from revloom.streaming import refresh, revenue
from revloom.streaming.changelog import METADATA_COLUMNS, Changelog
from revloom.streaming.runner import stream_source
from revloom.streaming.staging import EventFeed
from tests.rows import (
    PERIOD,
    at,
    day,
    event,
    record,
    collect_sorted,
    source,
    staged_rates,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write rows to a new file in the landing directory, restart the job, and return its output table."""

    def run_job(job, *rows, name="raw_events", window=PERIOD, **kwargs):
        landing_dir = str(tmp_path / name)
        source(spark, name, *rows).coalesce(1).write.mode("append").parquet(landing_dir)
        return job(stream_source(spark, name, landing_dir), warehouse, window, **kwargs)

    return run_job


@pytest.fixture
def deliver_with_crash(deliver, monkeypatch):
    """Like ``deliver``, but fail between the table write and the batch commit, then restart the job."""

    def crash_and_restart(table_name, *args, **kwargs):
        original_write = Table._write

        def write_then_fail(table, *write_args):
            original_write(table, *write_args)
            if table.path.endswith(table_name):
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Table, "_write", write_then_fail)
            deliver(*args, **kwargs)
        return deliver(args[0], **kwargs)

    return crash_and_restart


def test_each_file_is_ingested_exactly_once(spark, warehouse, tmp_path):
    # All lines are synthetic test data, including the malformed one.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, text in {
        "one.ndjson": '{"event_id": "e", "user_id": "a"}\n' * 2,
        "two.ndjson": "{}\n\n{broken",
    }.items():
        (landing_dir / name).write_text(text)
        report = refresh.bronze_events(stream_lines(spark, str(landing_dir)), warehouse)
    assert collect_sorted(report) == [("one.ndjson", 2, 0, 0), ("two.ndjson", 1, 1, 1)]


def test_staging_deduplicates_by_first_arrival_and_quarantines_late_events(
    deliver, deliver_with_crash, warehouse
):
    deliver(
        refresh.staged_events,
        event("repeated", None, 1, event_id="e", amount="5"),
        event("clock ahead", "login", 40, loaded_at=at(1)),
    )
    events = deliver_with_crash(
        "live_events",
        refresh.staged_events,
        event("repeated", None, 1, event_id="e", amount="1", loaded_at=at(2)),
        event("just in time", "login", at(1), loaded_at=at(4)),
        event("too late", "login", at(1), loaded_at=at(4) + timedelta(microseconds=1)),
    )
    assert collect_sorted(events, "user_id", "amount") == [
        ("clock ahead", None),
        ("just in time", None),
        ("repeated", 5.0),
    ]
    assert collect_sorted(EventFeed(warehouse).too_late.read(), "user_id") == [
        ("too late",)
    ]


def test_late_event_moves_new_user_to_earlier_date(deliver, deliver_with_crash):
    assert collect_sorted(
        deliver(refresh.daily_users, event("a", "login", 30), event("a", None, 30))
    ) == [(day(30), 1, 1)]
    late_events = [event("a", "login", 2, loaded_at=at(50)), event("a", "login", 30)]
    daily_users = deliver_with_crash(
        "live_first_event", refresh.daily_users, *late_events
    )
    assert collect_sorted(daily_users) == [(day(2), 1, 1), (day(30), 1, 0)]


def test_revenue_jobs_share_feed_without_double_counting(
    spark, deliver, deliver_with_crash
):
    rates = staged_rates(spark, ("2026-01-02", "USD", "EUR", "0.5"))
    purchase = event("a", "purchase", 2, amount="40", tax="4", currency="USD")
    assert deliver(refresh.user_ltv, event("a", "login", 1), rates=rates).isEmpty()
    assert collect_sorted(deliver(refresh.daily_revenue, purchase, rates=rates)) == [
        (day(2), 1, 0, 20, 18)
    ]
    assert collect_sorted(deliver(refresh.user_ltv, rates=rates)) == [
        ("a", "unknown", 18, 1, 0, at(2, 12))
    ]

    signup = event("a", "signup", 3, acquisition_channel="Email")
    next_batch = [purchase, event("a", "refund", at(2, 20), amount="3"), signup]
    user_ltv = deliver_with_crash(
        "live_user_ltv", refresh.user_ltv, *next_batch, rates=rates
    )
    assert collect_sorted(user_ltv) == [("a", "Email", 15, 1, 1, at(2, 20))]
    daily_revenue = deliver_with_crash(
        "live_daily_revenue", refresh.daily_revenue, rates=rates
    )
    assert collect_sorted(daily_revenue) == [(day(2), 1, 1, 20, 15)]


def test_gold_streams_consume_feed_during_concurrent_writes(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    feed = EventFeed.of_sales(warehouse)
    landing_dir.mkdir()
    writers = [
        feed.fill(stream_source(spark, "raw_events", str(landing_dir)), PERIOD),
        revenue.update_daily_revenue(feed, staged_rates(spark)),
        revenue.update_user_ltv(feed, staged_rates(spark)),
    ]
    streams = [
        writer.trigger(processingTime="100 milliseconds").start() for writer in writers
    ]
    try:
        for batch_size in range(1, 5):
            purchases = (
                event("a", "purchase", n, event_id=f"e{n}", amount="5")
                for n in range(1, batch_size + 1)
            )
            source(spark, "raw_events", *purchases).coalesce(1).write.mode(
                "append"
            ).parquet(str(landing_dir))
            streams[0].processAllAvailable()
        for stream in streams:
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    assert (
        collect_sorted(revenue.daily_revenue(warehouse).read(), "gross_revenue")
        == [(5,)] * 4
    )
    assert collect_sorted(revenue.user_ltv(warehouse).read(), "ltv", "purchases") == [
        (20, 4)
    ]


def test_refund_is_matched_to_late_arriving_purchase(deliver, deliver_with_crash):
    def collect_matches(df):
        return collect_sorted(df, "refund_id", "purchase_id")

    refund = event("a", "refund", at(2), event_id="first", refers_to_event_id="p")
    assert collect_matches(deliver(refresh.refund_matches, refund)) == [("first", None)]
    purchase = event("a", "purchase", at(1), event_id="p", loaded_at=at(3))
    assert collect_matches(
        deliver_with_crash("live_refund_matches", refresh.refund_matches, purchase)
    ) == [("first", "p")]
    cases = [
        ("a", at(15), "in time"),
        ("a", at(15, 0.001), "overdue"),
        ("b", at(5), "stranger"),
    ]
    refunds = (
        event(user, "refund", ts, event_id=refund_id, refers_to_event_id="p")
        for user, ts, refund_id in cases
    )
    assert collect_matches(deliver(refresh.refund_matches, *refunds)) == [
        ("first", "p"),
        ("in time", "p"),
        ("overdue", None),
        ("stranger", None),
    ]


def test_current_mrr_retracts_superseded_record_and_ignores_stale_update(
    deliver, deliver_with_crash
):
    initial_totals = deliver(
        refresh.current_mrr, record("s", "a", 5), name="raw_subscriptions"
    )
    assert collect_sorted(initial_totals) == [("basic", "active", "EUR", 1, 10)]
    cancellation = record("s", "a", 9, status="canceled", price=None)
    expected = [("basic", "canceled", "EUR", 1, 0)]
    totals = deliver_with_crash(
        "current_subscriptions",
        refresh.current_mrr,
        cancellation,
        name="raw_subscriptions",
    )
    assert collect_sorted(totals) == expected
    assert (
        collect_sorted(
            deliver(refresh.current_mrr, record("s", "a", 7), name="raw_subscriptions")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "name", "figure"),
    [
        (refresh.staged_events, "raw_events", "count(*)"),
        (refresh.daily_users, "raw_events", "sum(new_users)"),
        (refresh.current_mrr, "raw_subscriptions", "sum(subscriptions)"),
    ],
)
def test_no_rows_are_lost_when_window_advances(deliver, job, name, figure):
    def ingest_and_count(first_day, **day_by_user):
        rows = (
            event(user, "login", n) if name == "raw_events" else record("s", user, n)
            for user, n in day_by_user.items()
        )
        return (
            deliver(job, *rows, name=name, window=DateWindow.of(day(first_day)))
            .selectExpr(figure)
            .first()[0]
        )

    assert ingest_and_count(1, timely=1, early=3) == 1
    assert ingest_and_count(3, late=2) == 3


@pytest.mark.parametrize(
    "job",
    [
        refresh.user_ltv,
        refresh.daily_users,
        refresh.refund_matches,
        refresh.current_mrr,
    ],
)
def test_small_batch_rewrites_few_files(spark, deliver, warehouse, job):
    def ingest_and_list_files(users, get_day):
        if job is refresh.current_mrr:
            deliver(
                job,
                *(record("s", f"u{n}", get_day(n)) for n in users),
                name="raw_subscriptions",
            )
        else:
            event_types = ("purchase", "refund")
            rows = (
                event(
                    f"u{n}",
                    kind,
                    get_day(n),
                    event_id=kind,
                    refers_to_event_id="purchase",
                )
                for n in users
                for kind in event_types
            )
            deliver(
                job,
                *rows,
                **({"rates": staged_rates(spark)} if job is refresh.user_ltv else {}),
            )
        return set(Path(warehouse.root, "gold").rglob("*.parquet"))

    before = ingest_and_list_files(range(400), lambda n: 5 + n % 20)
    after = ingest_and_list_files(
        range(0, 400, 20), lambda n: 30 if job is refresh.current_mrr else 4
    )
    assert after != before and len(before - after) <= len(before) / 10


def test_changelog_keeps_latest_rows_across_replays_and_compactions(spark, warehouse):
    changelog = Changelog(
        warehouse.table(
            "gold", "things", f"id int, value int, {METADATA_COLUMNS}", "slot"
        ),
        ["id"],
        slots=2,
    )
    batches = [[(1, 10), (2, 20)], [(2, 21)], [], [(3, 30), (2, 5)], [(3, 31)]]
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        changelog.upsert(
            create_local_df(spark, batches[batch_id], "id int, value int"), batch_id
        )
    assert collect_sorted(changelog.read()) == [(1, 10), (2, 5), (3, 31)]
    assert changelog.table.partitions() == [0, 1, 2]
