"""End-to-end tests on two days of synthetic events, with hand-computed results for each layer."""

from datetime import date

import pytest

from eventstrata.jobs.lake import Lake
from eventstrata.jobs.medallion import run
from eventstrata.operators.quarantine import get_quarantine_table
from tests.builders import bag, collect_rows, write_lines

EVE = date(2024, 12, 31)
FIRST = date(2025, 1, 1)
SECOND = date(2025, 1, 2)

# Sample input: (event_id, user_id, event_type, event_ts, value) tuples, then the users CSV lines.
FIRST_DAY_EVENTS = [
    ("e1", "u1", "CLICK", "2025-01-01T10:00:00Z", 3),
    ("e2", "u2", "VIEW", "2025-01-01T10:05:00Z", None),
    ("e3", "u1", "PURCHASE", "2025-01-01T10:10:00Z", 25),
    ("e4", None, "CLICK", "invalid_ts", 1),
    ("e5", "u3", "CLICK", "2025-01-01T11:00:00Z", 1),
    ("e6", "u1", "click", "2025-01-01T11:05:00Z", 2),
    ("e7", "u2", "VIEW", None, 4),
    ("e8", "u2", "PURCHASE", "2025-01-01T11:30:00Z", "30"),
    ("e9", "u1", "VIEW", "2025-01-01T12:00:00Z", None),
]
SECOND_DAY_EVENTS = [
    ("e10", "u1", "CLICK", "2025-01-02T09:00:00Z", 1),
    ("e11", "u2", "VIEW", "2025-01-02T09:10:00Z", 2),
    ("e12", "u1", "PURCHASE", "2025-01-02T09:30:00Z", 20),
    ("e3", "u1", "PURCHASE", "2025-01-01T10:10:00Z", 25),
    ("e13", "u2", "VIEW", "2024-12-31T23:50:00Z", 1),
    ("e14", "", "CLICK", "2025-01-02T10:00:00Z", 1),
    ("e15", "u1", None, "2025-01-02T10:05:00Z", 3),
    ("e16", "u1", "PURCHASE", "2025-13-01T00:00:00Z", 5),
]
USER_CSV_LINES = [
    "user_id,country,signup_date",
    "u1,ID,2024-12-01",
    "u2,US,2024-12-15",
    "u3,SG,invalid_date",
    "u4,,2024-11-01",
]


@pytest.fixture(scope="module", params=[1, 2], ids=["run once", "run twice"])
def outcome(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    write_lines(base_dir / "events" / "first.jsonl", *FIRST_DAY_EVENTS)
    write_lines(base_dir / "events" / "second.jsonl", *SECOND_DAY_EVENTS)
    write_lines(base_dir / "users.csv", *USER_CSV_LINES)
    paths = [
        str(base_dir / name) for name in ("events", "users.csv", "lake", "quarantine")
    ]
    reports = [run(spark, *paths) for _ in range(request.param)]
    return reports[-1], Lake(spark, paths[2]), get_quarantine_table(spark, paths[3])


def test_report(outcome):
    report, _, _ = outcome
    assert (report.records, report.corrupt_records, report.verdict) == (
        17,
        3,
        "some_bad",
    )
    assert report.dates == {None, EVE, FIRST, SECOND}


def test_quarantine(outcome):
    _, _, quarantine = outcome
    columns = ("event_id", "value", "event_date", "reason", "file_name")
    assert collect_rows(quarantine.read(), *columns) == bag(
        ("e4", 1.0, None, "bad_timestamp", "first.jsonl"),
        ("e8", None, FIRST, "bad_value", "first.jsonl"),
        ("e16", 5.0, None, "bad_timestamp", "second.jsonl"),
    )


def test_bronze(outcome):
    _, lake, _ = outcome
    counts_by_date = collect_rows(lake.bronze.read(), "event_date")
    assert counts_by_date == {(None,): 1, (EVE,): 1, (FIRST,): 6, (SECOND,): 5}


def test_silver(outcome):
    _, lake, _ = outcome
    columns = (
        "event_id",
        "event_date",
        "country",
        "value",
        "is_purchase",
        "days_since_signup",
    )
    assert collect_rows(lake.silver.read(), *columns) == bag(
        ("e13", EVE, "US", 1.0, False, 16),
        ("e1", FIRST, "ID", 3.0, False, 31),
        ("e2", FIRST, "US", 0.0, False, 17),
        ("e3", FIRST, "ID", 25.0, True, 31),
        ("e5", FIRST, "SG", 1.0, False, None),
        ("e6", FIRST, "ID", 2.0, False, 31),
        ("e9", FIRST, "ID", 0.0, False, 31),
        ("e10", SECOND, "ID", 1.0, False, 32),
        ("e11", SECOND, "US", 2.0, False, 18),
        ("e12", SECOND, "ID", 20.0, True, 32),
        ("e14", SECOND, "UNKNOWN", 1.0, False, None),
        ("e15", SECOND, "ID", 3.0, False, 32),
    )


def test_gold(outcome):
    _, lake, _ = outcome
    assert collect_rows(lake.gold()) == bag(
        (EVE, "US", 1, 1.0, 0, 1, None),
        (FIRST, "ID", 4, 30.0, 1, 1, 31.0),
        (FIRST, "SG", 1, 1.0, 0, 1, None),
        (FIRST, "US", 1, 0.0, 0, 1, None),
        (SECOND, "ID", 3, 24.0, 1, 1, 32.0),
        (SECOND, "UNKNOWN", 1, 1.0, 0, 1, None),
        (SECOND, "US", 1, 2.0, 0, 1, None),
    )
