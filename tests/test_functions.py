"""Tests for string parsing, date helpers, date windows and currency rounding."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from revloom.functions.dates import explode_date_range, utc_date, week_start
from revloom.functions.money import to_euros
from revloom.functions.parsing import parse_date, parse_instant, parse_number
from revloom.period import DateWindow
from revloom.sources.literals import create_local_df
from tests.rows import at, day, collect_sorted

# The invalid values below are synthetic test data.
NUMBERS = {
    "9.99": 9.99,
    "-3": -3.0,
    " +1.25e1 ": 12.5,
    ".5": 0.5,
    "5.": 5.0,
    "1E-2": 0.01,
}
INVALID_NUMBERS = [
    "",
    ".",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "$5",
    "1,50",
    "1d",
    "0x10",
    "\t1",
    "1\n",
    "٣",
    None,
]
DATES = {
    "2026-01-05": day(5),
    " 2024-02-29 ": date(2024, 2, 29),
    "9999-12-31": date(9999, 12, 31),
}
INVALID_DATES = [
    "2026-02-29",
    "2026-1-5",
    "20260105",
    "2026-01",
    "2026-01-05T00:00:00",
    "0000-01-01",
    "",
    None,
]
TIMESTAMPS = {
    "2026-01-05": at(5),
    " 2026-01-05 10:30:00 ": at(5, 10.5),
    "2026-01-05T10:30:00Z": at(5, 10.5),
    "2026-01-05T00:30:00+01:00": at(4, 23.5),
    "2026-01-05 22:00:00-05:00": at(6, 3),
    "2026-01-05T00:00:00.000001": datetime(2026, 1, 5, 0, 0, 0, 1, UTC),
    "2026-01-05T00:00:00.5-00:00": datetime(2026, 1, 5, 0, 0, 0, 500_000, UTC),
}
INVALID_TIMESTAMPS = [
    "2026-01-05T10:30",
    "2026-01-05t10:30:00",
    "2026-01-05T24:00:00",
    "2026-01-05T10:30:60",
    "2026-01-05T10:30:00.1234567",
    "2026-01-05T10:30:00+0100",
    "2026-01-05T10:30:00+01:60",
    "2026-01-05T10:30:00 UTC",
    "2026-01-05Z",
    "2026-02-30T10:30:00",
    "1768900000",
    "now",
    None,
]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (parse_number, NUMBERS, INVALID_NUMBERS),
        (parse_date, DATES, INVALID_DATES),
        (parse_instant, TIMESTAMPS, INVALID_TIMESTAMPS),
    ],
)
def test_parsers_accept_only_supported_formats(spark, parse, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    input_df = create_local_df(spark, [(text,) for text in expected], "text string")
    assert dict(collect_sorted(input_df.withColumn("value", parse("text")))) == expected


def test_to_euros_rounds_decimal_value_half_away_from_zero(spark):
    expected = {
        (1.005, None, "EUR"): 1.01,
        (-1.005, 0.5, "EUR"): -1.01,
        (2.675, 1.0, "USD"): 2.68,
        (0.01, 0.5, "USD"): 0.01,
        (1_000_000.0, 0.1234565, "USD"): 123_457.0,
        (10.0, None, "USD"): None,
        (9_999_999_999.995, None, "EUR"): None,
        (9_000_000_000.0, 2.0, "USD"): None,
    }
    amounts_df = create_local_df(
        spark, list(expected), "amount double, rate double, currency string"
    )
    assert {
        row[:3]: row[3]
        for row in collect_sorted(amounts_df.withColumn("euros", to_euros("amount")))
    } == expected


def test_date_and_week_start_use_utc(spark):
    timestamps = [(at(4, 23.99),), (at(5),), (datetime(1969, 12, 31, 23, tzinfo=UTC),)]
    dates_df = create_local_df(spark, timestamps, "instant timestamp").select(
        utc_date("instant").alias("day")
    )
    assert collect_sorted(dates_df.withColumn("week", week_start("day"))) == [
        (date(1969, 12, 31), date(1969, 12, 29)),
        (day(4), date(2025, 12, 29)),
        (day(5), day(5)),
    ]


def test_explode_date_range_skips_reversed_or_null_bounds(spark):
    ranges_df = create_local_df(
        spark,
        [(day(1), day(2)), (day(9), day(5)), (None, day(5))],
        "first date, last date",
    )
    assert collect_sorted(
        ranges_df.select(explode_date_range(F.col("first"), F.col("last")))
    ) == [(day(1),), (day(2),)]


@pytest.mark.parametrize("start", ["2026-01-01", "20260101", 20260101, day(1)])
def test_date_window_bounds_are_inclusive(start):
    assert DateWindow.of(start).days() == [day(1), day(2)]
    assert DateWindow.of(start, 40).end == at(42)


@pytest.mark.parametrize(("start", "interval"), [("2026-01-01", -1), ("01/01/2026", 1)])
def test_invalid_date_window_raises_value_error(start, interval):
    with pytest.raises(ValueError):
        DateWindow.of(start, interval)
