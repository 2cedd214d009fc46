"""A small edge-case dataset with many ties, nulls, boundary values and skewed keys.

All data is synthetic, including the corrupt lines. Values are sampled from small pools to force
collisions, and one user ID and one event ID each account for about a third of the rows.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP = pa.timestamp("us", "UTC")
_STRING = pa.string()
_EVENT_FIELDS = {
    "event_id": _STRING,
    "user_id": _STRING,
    "event_type": _STRING,
    "event_ts": _TIMESTAMP,
    "value": pa.float64(),
}
_USER_FIELDS = {"user_id": _STRING, "country": _STRING, "signup_date": _STRING}
_LINE_FIELDS = {"file_name": _STRING, "batch_date": pa.date32(), "line": _STRING}

SCHEMAS = {
    "event_lines": _LINE_FIELDS,
    "relay_lines": _LINE_FIELDS,
    "user_lines": {"line_id": pa.int64(), "line": _STRING},
    "stored_events": _EVENT_FIELDS,
    "raw_events": {**_EVENT_FIELDS, "batch_date": pa.date32()},
    "late_events": {**_EVENT_FIELDS, "batch_date": pa.date32()},
    "erasure_requests": {"user_id": _STRING},
    "user_ref": _USER_FIELDS,
    "user_updates": {"update_id": pa.int64(), **_USER_FIELDS, "changed_at": _TIMESTAMP},
}

_USER_IDS = [
    None,
    "",
    " ",
    "007",
    "7",
    "U1",
    "ü",
    "𝒰",
    "ｕ",
    *(f"u{n}" for n in range(12)),
]
_COUNTRIES = [None, "", "UNKNOWN", "NA", "BR", "BR", "br", "BR ", "日本", "North, East"]
_EVENT_TYPES = [
    None,
    "",
    "VIEW",
    "VIEW",
    "CLICK",
    "CLICK",
    "PURCHASE",
    "PURCHASE",
    "PURCHASE ",
    "ПОИСК",
]
_VALUES = [0.0, -0.0, -1.0, 1.0, 1.0, 2.5, 0.125, 19.99, 4000.0]
_INVALID_SIGNUP_DATES = [
    None,
    "",
    "2026-02-30",
    "2026-1-5",
    "2026-01-05 ",
    "0000-01-01",
    "20260105",
]
_OFFSET_SECONDS = [
    0,
    0,
    1e-6,
    59.999999,
    60,
    1800,
    1800.000001,
    3599,
    3600,
    3630,
    -1e-6,
    -30,
    -1800,
]

_EDGE_CASE_LINES = [
    "",
    " \t",
    "[]",
    "{}",
    "null",
    "12",
    '"text"',
    "not json",
    "[null]",
    '[1, {"event_id": "in-mixed-array"}]',
    '["{}"]',
    '{"event_id": "cut-off", "value": "x", "user_id": "u',
    '{"event_id": "no-value", "value":}',
    '{"event_id": "first"}{"event_id": "second"}',
    '{"event_id": "trailing"} text',
    "{'event_id': 'single-quotes'}",
    '  {"event_id": "padded", "event_ts": "2026-03-02"}  ',
    '{"event_id": "brace}", "event_ts": "2026-03-02 23:30:00", "value": "NaN"}',
    '{"event_id":5,"user_id":7,"event_type":true,"event_ts":1772409828,"value":"-Infinity"}',
    '{"event_id": "numbers", "a": 0.001, "b": 1e40, "c": 1234567890123456789012, "d": -0}',
    '{"event_id": "cases", "Value": 3, "EVENT_TS": "x", "a.b": 1, "country": "FR", "reason": 1}',
    '{"event_id": "nested", "context": {"event_ts": "soon", "value": "b", "Value": 1}, "tags": []}',
    '{"event_id": "map", "event_ts": "2026-03-02", "context": {"b": null, "a": 1}, "tags": [true]}',
    '{"event_id": "map", "event_ts": "2026-03-02", "context": {"a": 1}, "tags": ["z"]}',
    '{"event_id": "no-map", "event_ts": "2026-03-02", "context": "text"}',
    '{"event_id": "no-list", "event_ts": "2026-03-02", "context": {}, "tags": "a,b"}',
    '{"event_id": "quoted-year", "event_ts": "2026"}',
    '{"event_id": "time-alone", "event_ts": "10:00"}',
    '{"event_id": "two-faults", "event_ts": "02/03/2026", "value": "3"}',
    '[{"event_id": "good", "value": 1}, {"event_id": "quoted", "value": "2"}, {"event_ts": ""}]',
]


def write_dataset(directory: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_edge_case_dataset(directory: Path, seed: int = 1, size: int = 900) -> str:
    """Write an edge-case dataset with about `size` rows in each main event table."""
    generator = _DataGenerator(seed, size)
    stored_by_key = {
        (row[0], row[3]): row
        for row in (generator.event(date(2026, 2, 6)) for _ in range(size))
    }
    raw_events = [
        (*generator.sent_event(), generator.batch_date()) for _ in range(size)
    ]
    lines = [generator.line() for _ in range(size)] + 2 * _EDGE_CASE_LINES
    users = [generator.user() for _ in range(40)]
    updates = [
        (update_id, *generator.user(), generator.instant(date(2026, 2, 6)))
        for update_id in range(60)
    ]
    return write_dataset(
        directory,
        stored_events=list(stored_by_key.values()),
        raw_events=raw_events + raw_events[:30] + 40 * raw_events[:1],
        event_lines=[
            (generator.file_name(), generator.batch_date(), line) for line in lines
        ],
        user_ref=users + users[:3],
        user_lines=list(enumerate(_build_csv_lines(users))),
        user_updates=updates + updates[:5],
        late_events=[
            (*generator.event(date(2026, 1, 25)), generator.batch_date())
            for _ in range(40)
        ],
        relay_lines=[
            ("relay", generator.batch_date(), generator.relay_line()) for _ in range(60)
        ],
        erasure_requests=[
            (user_id,) for user_id in (None, "", "7", "ü", "u1", "u1", "unknown")
        ],
    )


def _build_csv_lines(users: list[tuple]) -> list[str]:
    header = "user_id,country,signup_date"
    rows = [
        ",".join("" if cell is None else f'"{cell}"' for cell in user) for user in users
    ]
    return [header, *rows, "", ",,", header, "short", "#1,FR,2026-01-06,surplus"]


class _DataGenerator(random.Random):
    def __init__(self, seed: int, size: int) -> None:
        super().__init__(seed)
        self.event_ids = [
            None,
            None,
            None,
            "",
            "E1",
            *(f"e{n}" for n in range(size // 2)),
        ]

    def skewed(self, hot_key: str, pool: list) -> str | None:
        return hot_key if self.random() < 1 / 3 else self.choice(pool)

    def instant(self, first: date) -> datetime:
        midnight = datetime(first.year, first.month, first.day, tzinfo=UTC)
        return midnight + timedelta(self.randrange(22), self.choice(_OFFSET_SECONDS))

    def batch_date(self) -> date:
        return date(2026, 3, 5) + timedelta(self.randrange(7))

    def file_name(self) -> str:
        return self.choice(["web.jsonl", "app 1+%20.jsonl", "007", "_hidden/ü=1"])

    def event(self, first: date) -> tuple:
        pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
        event_ts = self.choices([self.instant(first), None, pre_epoch_ts], [96, 3, 1])[
            0
        ]
        value = self.choices(
            [self.choice(_VALUES), float("nan"), float("inf")], [98, 1, 1]
        )[0]
        event_id = self.skewed("storm", self.event_ids)
        user_id = self.skewed("busy", _USER_IDS)
        return event_id, user_id, self.choice(_EVENT_TYPES), event_ts, value

    def sent_event(self) -> tuple:
        event_id, user_id, event_type, event_ts, value = self.event(date(2026, 2, 20))
        event_type = self.choice([event_type, event_type and event_type.lower()])
        return (
            event_id,
            user_id,
            event_type,
            event_ts,
            self.choice([value, value, None]),
        )

    def line(self) -> str:
        event = dict(zip(_EVENT_FIELDS, self.sent_event(), strict=True))
        iso_ts = event["event_ts"] and event["event_ts"].isoformat()
        event["event_ts"] = self.choices(
            [iso_ts, "2026-02-30T00:00:00Z", True], [30, 1, 1]
        )[0]
        event["value"] = self.choice([*_VALUES, *_VALUES, None, "-7.5", "12,50", ""])
        return json.dumps(
            event | self.choice([{}, {"channel": "mail"}, {"channel": 3}])
        )

    def relay_line(self) -> str:
        json_array = f"[{self.line()}, {self.line()}]"
        return self.choice([json_array, json_array[: self.randrange(len(json_array))]])

    def user(self) -> tuple:
        valid_date = str(date(2026, 1, 1) + timedelta(self.randrange(55)))
        signup_date = self.choices(
            [valid_date, self.choice(_INVALID_SIGNUP_DATES)], [3, 1]
        )[0]
        return self.skewed("busy", _USER_IDS[:-2]), self.choice(_COUNTRIES), signup_date
