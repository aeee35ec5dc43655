"""Scheduled refreshes of live tables: process all available data, stop, and return the table.

Each function resumes its streams from their checkpoints in the warehouse, so it can be called
repeatedly. To run continuously, start the same writers with a different trigger. A table covers every
window it has been refreshed with. Rows for later dates are buffered until a window includes them.
"""

from pyspark.sql import DataFrame

from revloom.period import DateWindow
from revloom.plans.warehouse import Warehouse
from revloom.streaming import ingest, revenue, subscriptions, users
from revloom.streaming.runner import run_available_now
from revloom.streaming.staging import EventFeed


def bronze_events(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Ingest new event files and return loaded and corrupt row counts for every file ingested so far."""
    run_available_now(ingest.ingest_event_lines(lines, warehouse))
    return ingest.load_report(warehouse)


def staged_events(
    raw: DataFrame, warehouse: Warehouse, window: DateWindow
) -> DataFrame:
    """Refresh the cleaned events, deduplicated by first arrival. Events that arrive too late are stored separately."""
    feed = EventFeed(warehouse)
    run_available_now(feed.fill(raw, window))
    return feed.table.read()


def daily_users(raw: DataFrame, warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Refresh the exact daily counts of active and new users."""
    run_available_now(users.update_daily_users(raw, warehouse, window))
    return users.daily_users(warehouse).read()


def daily_revenue(
    raw: DataFrame, warehouse: Warehouse, window: DateWindow, rates: DataFrame
) -> DataFrame:
    """Refresh daily purchase and refund counts, and gross and net revenue converted at the staged ``rates``."""
    feed = EventFeed.of_sales(warehouse)
    run_available_now(feed.fill(raw, window), revenue.update_daily_revenue(feed, rates))
    return revenue.daily_revenue(warehouse).read()


def user_ltv(
    raw: DataFrame, warehouse: Warehouse, window: DateWindow, rates: DataFrame
) -> DataFrame:
    """Every buyer's current lifetime value and signup channel."""
    feed = EventFeed.of_sales(warehouse)
    run_available_now(feed.fill(raw, window), revenue.update_user_ltv(feed, rates))
    return revenue.user_ltv(warehouse).read()


def refund_matches(
    raw: DataFrame, warehouse: Warehouse, window: DateWindow
) -> DataFrame:
    """Refresh refund-to-purchase matches, including refunds that are still unmatched."""
    feed = EventFeed.of_sales(warehouse)
    run_available_now(feed.fill(raw, window), revenue.update_refund_matches(feed))
    return revenue.refund_matches(warehouse).read().drop("refund_date")


def current_mrr(raw: DataFrame, warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Refresh subscription counts and MRR by current plan, status and currency."""
    run_available_now(subscriptions.update_mrr_totals(raw, warehouse, window))
    return subscriptions.mrr_totals(warehouse)
