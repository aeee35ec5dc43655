"""Date windows and the parameters of a pipeline run."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Day = date | str | int

RETENTION_WEEKS = 4


def as_date(day: Day) -> date:
    """Parse a ``yyyyMMdd`` or ``yyyy-MM-dd`` value into a date. Dates are returned unchanged."""
    return day if isinstance(day, date) else date.fromisoformat(str(day))


def midnight(day: Day) -> datetime:
    """Return the start of the day as a UTC timestamp."""
    return datetime.combine(as_date(day), time.min, UTC)


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of UTC dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"window ends on {self.last}, before it starts on {self.first}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    @classmethod
    def of(cls, start: Day, interval: int = 1) -> DateWindow:
        """Create a window of ``start`` plus the next ``interval`` days, so an interval of 1 spans two days."""
        return cls(as_date(start), as_date(start) + timedelta(interval))

    @classmethod
    def between(cls, first: Day, last: Day) -> DateWindow:
        return cls(as_date(first), as_date(last))

    @classmethod
    def parse(cls, text: str) -> DateWindow:
        """Parse the ``first..last`` format produced by ``str``."""
        return cls.between(*text.split(".."))

    @classmethod
    def spanning(cls, windows: Collection[DateWindow]) -> DateWindow:
        """Return the smallest window that contains all the given windows."""
        return cls(
            min(window.first for window in windows),
            max(window.last for window in windows),
        )

    @classmethod
    def runs_of(cls, days: Collection[date]) -> list[DateWindow]:
        """Group distinct dates into contiguous windows."""
        groups = (
            list(group)
            for _, group in groupby(
                enumerate(sorted(days)), lambda day: day[1].toordinal() - day[0]
            )
        )
        return [cls(group[0][1], group[-1][1]) for group in groups]

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def end(self) -> datetime:
        """The exclusive upper bound: midnight UTC after the last day."""
        return midnight(self.last + timedelta(1))

    def days(self) -> list[date]:
        return [self.first + timedelta(offset) for offset in range(self.length)]

    def widened(self, before: int = 0, after: int = 0) -> DateWindow:
        return DateWindow(self.first - timedelta(before), self.last + timedelta(after))

    def covers(self, column: str) -> Column:
        """Return a predicate for dates in the window. It allows partition pruning on date-partitioned tables."""
        return F.col(column).between(self.first, self.last)

    def covers_instant(self, column: str) -> Column:
        """Return a predicate for timestamps in the window."""
        return (F.col(column) >= midnight(self.first)) & (F.col(column) < self.end)

    def calendar(self, spark: SparkSession, column: str = "event_date") -> DataFrame:
        """Return a date spine with one row per day in the window."""
        offsets = spark.range(self.length, numPartitions=1)
        return offsets.select(
            F.date_add(F.lit(self.first), F.col("id").cast("int")).alias(column)
        )


# Covers every plausible record date, even if the run's clock is wrong.
ALL_TIME = DateWindow(date(1900, 1, 1), date(9000, 1, 1))


@dataclass(frozen=True)
class Run:
    """The parameters that determine a run's output.

    ``window`` is the date range to process. ``calendar`` is the range over which subscriptions are
    expanded, and defaults to the span of the window and the stored calendar. ``run_date`` is recorded
    on staged spend. ``loaded_before`` excludes events loaded at or after that time, so a run can be
    reproduced with the same input. ``retention_weeks`` is the cohort retention horizon, and
    ``added_fields`` are extra string fields on events that are passed through to the silver tables.
    """

    window: DateWindow
    calendar: DateWindow | None = None
    run_date: date = field(default_factory=lambda: datetime.now(UTC).date())
    loaded_before: datetime | None = None
    retention_weeks: int = RETENTION_WEEKS
    added_fields: tuple[str, ...] = ()

    @classmethod
    def of(cls, start: Day, interval: int = 1, **options) -> Run:
        return cls(DateWindow.of(start, interval), **options)

    @property
    def ledger_days(self) -> DateWindow:
        return self.calendar or self.window
