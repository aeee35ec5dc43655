"""Generate small edge-case input tables with ties, duplicate IDs, boundary timestamps and malformed values.

All data is synthetic, including the corrupted text. Values are sampled from short lists so that
collisions that are rare in real data occur frequently.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from revloom.sources.bronze import SCHEMAS

START = datetime(2026, 1, 1, tzinfo=UTC)

# One hot key accounts for about a third of the rows. The last two IDs sort differently in UTF-16.
USERS = (
    ["shared"] * 20
    + [f"u{i}" for i in range(32)]
    + ["", " u1", "U1", "é", None, "\uffee", "😀"]
)
CHANNELS = [None] * 5 + [
    "Search",
    "Search",
    " Search ",
    "search",
    "Social",
    "video",
    "",
    " ",
    "unknown",
    "Search\t",
]
TYPES = (
    ["signup"] * 2
    + ["purchase"] * 5
    + ["refund"] * 3
    + ["login"] * 4
    + [None, "", "Purchase", "signup "]
)
CURRENCIES = [
    "EUR",
    "EUR",
    "USD",
    "USD",
    "GBP",
    " usd ",
    "eur",
    "",
    " ",
    None,
    "XXX",
    "USD\t",
]
NUMBERS = [
    "9.99",
    "9.99",
    "20",
    "120.5",
    "0",
    "-3",
    "1.005",
    "2.675",
    "0.004",
    "1.25e1",
    " 7 ",
    "+.5",
    "5.",
]
BAD_NUMBERS = [None, "", "NaN", "Infinity", "$5", "1,50", "1e999", "1d", "1e12", "\t3"]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2026-02-30",
    "2026-1-5",
    "2026-01-05T24:00:00",
    "2026-01-05T10:00",
    "1970-01-01",
]
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 95, 720, 1410)
] + [
    timedelta(minutes=90, microseconds=1),
    timedelta(days=1, microseconds=-1),
]
CORRUPT_JSON = [
    "",
    "  ",
    "plain text",
    "[]",
    "{}",
    "7",
    "null",
    '{"event_id": "cut',
    '{"user_id": "a"} trailing',
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class DataGenerator(random.Random):
    def number(self) -> str | None:
        return self.choice(NUMBERS if self.random() < 0.8 else BAD_NUMBERS)

    def instant(self) -> datetime:
        return START + timedelta(self.randint(-1, 41)) + self.choice(TIME_OFFSETS)

    def spelling(self, timestamp: datetime) -> str | None:
        if self.random() < 0.04:
            return self.choice(BAD_TIMES)
        naive = timestamp.replace(tzinfo=None)
        with_offset = timestamp.astimezone(
            timezone(timedelta(minutes=self.choice([-660, 330, 840])))
        ).isoformat()
        return self.choice(
            [naive.isoformat(), f"{naive.isoformat()}Z", f" {naive} ", with_offset]
        )

    def day(self, min_offset: int = -3, max_offset: int = 43) -> str | None:
        day = (START + timedelta(self.randint(min_offset, max_offset))).date()
        return self.choices(
            [str(day), f" {day}", None, "2026-13-01", f"{day}T00:00:00"],
            [30, 1, 1, 1, 1],
        )[0]

    def events(self, count: int) -> list[dict]:
        ids = (
            [f"e{i}" for i in range(count // 2)]
            + ["", None]
            + ["popular"] * (count // 50)
        )
        events = []
        while len(events) < count:
            timestamp = self.instant()
            key_fields = {
                "event_id": self.choice(ids),
                "user_id": self.choice(USERS),
                "event_type": self.choice(TYPES),
            }
            user_event_ids = [
                event["event_id"]
                for event in events
                if event["user_id"] == key_fields["user_id"]
            ]
            for _ in range(self.choice([1, 1, 1, 2, 3])):
                delay = timedelta(hours=self.choice([-30, 1, 1, 1, 1, 26, 72, 73, 400]))
                payload = {
                    "refers_to_event_id": self.choice(
                        [None, self.choice(ids), self.choice(user_event_ids or ids)]
                    ),
                    "acquisition_channel": self.choice(CHANNELS),
                    "page": self.choice(["/", "/cart", "/é", None]),
                    "schema_version": self.choice(["1", "2", "3", None]),
                    "amount": self.number(),
                    "currency": self.choice(CURRENCIES),
                    "tax": self.number(),
                    "event_time": self.spelling(timestamp),
                    "loaded_at": timestamp + delay,
                }
                events += [key_fields | payload] * self.choice([1, 1, 1, 2])
        return events

    def subscriptions(self, count: int) -> list[dict]:
        records = []
        while len(records) < count:
            key_fields = {
                "subscription_id": self.choice(
                    [f"s{self.randrange(count * 4)}"] * 30 + ["", None]
                ),
                "user_id": self.choice(USERS),
            }
            timestamp, terms = self.instant(), {}
            for _ in range(self.randint(1, 6)):
                new_terms = {
                    "plan_id": self.choice(["basic", "pro", "", None]),
                    "price": self.number(),
                    "status": self.choice(
                        ["active"] * 5
                        + ["trialing", "past_due", "canceled", "Active", None]
                    ),
                    "currency": self.choice(CURRENCIES),
                    "start_date": self.day(-20, 42),
                    "end_date": self.choice([None, self.day(0, 60)]),
                }
                terms = {
                    name: terms.get(name, new) if self.random() < 0.7 else new
                    for name, new in new_terms.items()
                }
                timestamp = self.choice(
                    [
                        timestamp,
                        timestamp + timedelta(hours=1),
                        self.instant(),
                        self.instant(),
                    ]
                )
                records.append(
                    key_fields | terms | {"created_at": self.spelling(timestamp)}
                )
        return records

    def spend(self, count: int) -> list[dict]:
        return [
            {
                "spend_date": self.day(),
                "channel": self.choice(CHANNELS),
                "spend": self.number(),
            }
            for _ in range(count)
        ]

    def rates(self, count: int) -> list[dict]:
        return [
            {
                "rate_date": self.day(),
                "from_currency": self.choice(
                    ["USD", "USD", "USD", "GBP", "EUR", "usd", "", None]
                ),
                "to_currency": self.choice(["EUR"] * 5 + ["USD", "eur", None]),
                "rate": self.choice(
                    [
                        "0.9",
                        "0.90",
                        "0.8765435",
                        "1.15",
                        "1e-3",
                        "0",
                        "-1",
                        "1e7",
                        "n/a",
                        None,
                    ]
                ),
            }
            for _ in range(count)
        ]

    def csv_files(self, header: str, files: list[list[dict]]) -> list[dict]:
        def format_row(row: dict) -> str:
            cells = [
                self.choice(["{}", '"{}"']).format(value or "")
                for value in row.values()
            ]
            return ",".join(
                self.choices([cells, cells[1:], [*cells, "more"], []], [20, 1, 1, 1])[0]
            )

        texts = (
            self.choice(["\n", "\r\n"]).join(
                ["\ufeff" + header, *map(format_row, rows), ""]
            )
            for rows in files
        )
        return [
            {"file_id": 9 - i, "file_name": f"{i}.csv", "file_text": text}
            for i, text in enumerate(texts)
        ]


def tables(seed: int) -> dict[str, list[dict]]:
    generator = DataGenerator(seed)

    lines = list(CORRUPT_JSON)
    for event in map(dict, generator.events(300)):
        del event["loaded_at"]
        event["timestamp"] = event.pop("event_time")
        extra_fields = generator.choice(
            [
                {},
                {"device": "phone", "campaign": None},
                {"context": {"user_id": "nested"}},
            ]
        )
        lines.append(
            json.dumps(event | extra_fields, ensure_ascii=generator.random() < 0.5)
        )
    event_files = [
        "events-2026-01-03.ndjson",
        "events-2026-01-28 a+b%.ndjson",
        "events-2026-02-02.ndjson",
        "",
    ]

    documents = {
        "array.json": json.dumps(generator.subscriptions(30), indent=2),
        "single.json": json.dumps(generator.subscriptions(1)[0]),
        "cut.json": json.dumps(generator.subscriptions(5))[:-30],
        "none.json": "[ ]",
        "blank.json": "\n",
        "lines.ndjson": "\r\n".join(
            [*map(json.dumps, generator.subscriptions(30)), *CORRUPT_JSON]
        ),
    }
    return {
        "raw_events": generator.events(1500),
        "raw_subscriptions": generator.subscriptions(500),
        "marketing_spend": generator.spend(500),
        "currency_rates": generator.rates(250),
        "event_lines": [
            {"line_id": i, "file_name": generator.choice(event_files), "raw_line": line}
            for i, line in enumerate(lines)
        ],
        "subscription_files": [
            {"file_id": i, "file_name": name, "file_text": text}
            for i, (name, text) in enumerate(documents.items())
        ],
        "spend_files": generator.csv_files(
            "date,channel,spend", [generator.spend(100), [], generator.spend(100)]
        ),
        "rate_files": generator.csv_files(
            "date,from_currency,to_currency,rate",
            [generator.rates(100), generator.rates(100)],
        ),
    }


def write(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, columns in SCHEMAS.items():
        fields = (column.split() for column in columns.split(","))
        schema = pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
