"""Keep the recurring revenue ledger complete as its calendar grows.

The ledger is partitioned by record creation date, and a run overwrites the partitions in its window.
Subscriptions in other partitions may still be active, so they need rows for dates added to the calendar.
"""

from __future__ import annotations

from datetime import timedelta
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from revloom.models.subscriptions import mrr_daily
from revloom.period import DateWindow

if TYPE_CHECKING:
    from revloom.plans.warehouse import Warehouse

_IN_PROGRESS = "extending"


def build_entries(subscriptions: DataFrame, calendar: DateWindow) -> DataFrame:
    """Expand subscriptions into daily ledger rows, range partitioning first to avoid shuffling the expanded output."""
    return mrr_daily(
        subscriptions.repartitionByRange(
            "event_date", "subscription_id", "user_id", "created_at"
        ),
        calendar,
    )


def extend_other_days(
    warehouse: Warehouse, window: DateWindow, calendar: DateWindow
) -> None:
    """Expand subscription records created outside the window to cover the ``calendar``.

    Rows for new dates are appended. Partitions are overwritten only if dates were removed from the
    calendar, or if the previous extension was interrupted and may have left a partial append.
    """
    markers = warehouse.markers("ledger")
    table = warehouse.model("mrr_daily")
    (last_marker,) = markers.read()[-1:] or [_IN_PROGRESS]
    if last_marker == str(calendar):
        return
    staging_table = warehouse.model("stage_subscriptions")
    if other_partitions := [
        day for day in staging_table.partitions() if day not in window
    ]:
        markers.add(_IN_PROGRESS)
        added_ranges = (
            None
            if last_marker == _IN_PROGRESS
            else _added_date_ranges(DateWindow.parse(last_marker), calendar)
        )
        if added_ranges is None:
            table.replace_partitions(
                build_entries(staging_table.read(other_partitions), calendar),
                other_partitions,
            )
        for date_range in added_ranges or ():
            table.append(
                build_entries(staging_table.read(other_partitions), date_range)
            )
    markers.add(str(calendar))


def _added_date_ranges(old: DateWindow, new: DateWindow) -> list[DateWindow] | None:
    """Return the date ranges added to the calendar, or None if any date was removed."""
    if old.first not in new or old.last not in new:
        return None
    candidate_ranges = (new.first, old.first - timedelta(1)), (
        old.last + timedelta(1),
        new.last,
    )
    return [
        DateWindow(first, last) for first, last in candidate_ranges if first <= last
    ]
