"""Tests for event deduplication."""

import math

import pytest

from eventstrata.operators.dedup import clean_events, get_latest_versions
from eventstrata.schemas import EVENT_SCHEMA
from tests.builders import (
    at,
    bag,
    event,
    make_df,
    march,
    get_physical_plan,
    collect_rows,
)

# Each case is a (dropped version, retained version) pair.
PRECEDENCE_CASES = {
    "later time": (event("e", at(1), 9.0), event("e", at(2), 1.0)),
    "any time over none": (event("e", None, 9.0), event("e", at(1), 1.0)),
    "negative over missing value": (event("e", at(1), None), event("e", at(1), -1.0)),
    "user by code point": (event("e", at(1), user="ｕ"), event("e", at(1), user="𝒰")),
    "type as sent": (event("e", at(1), kind="VIEW"), event("e", at(1), kind="click")),
    "null ids are one event": (event(None, at(1)), event(None, at(2))),
}


@pytest.mark.parametrize(
    ("loser", "winner"), PRECEDENCE_CASES.values(), ids=PRECEDENCE_CASES
)
def test_precedence_is_independent_of_input_order(spark, loser, winner):
    for rows in ([loser, winner, loser], [winner, loser, winner]):
        assert collect_rows(
            get_latest_versions(make_df(spark, rows, EVENT_SCHEMA))
        ) == bag(winner)


def test_nan_is_the_highest_value(spark):
    rows = [event("e", at(1), math.inf), event("e", at(1), math.nan)]
    assert math.isnan(clean_events(make_df(spark, rows, EVENT_SCHEMA)).first().value)


def test_clean_events_normalises_fields(spark):
    rows = [
        event("a", at(1), None, kind=" straße"),
        event("A", None, kind=None),
        event("", at(2)),
    ]
    cleaned_df = clean_events(make_df(spark, rows, EVENT_SCHEMA))
    assert collect_rows(
        cleaned_df, "event_id", "event_type", "value", "event_date"
    ) == bag(
        ("a", " STRASSE", 0.0, march(1)),
        ("A", None, 1.0, None),
        ("", "VIEW", 1.0, march(2)),
    )


def test_keep_null_ids_retains_all_null_id_events(spark):
    events_df = make_df(
        spark, 3 * [event(None, at(1))] + 2 * [event("", at(1))], EVENT_SCHEMA
    )
    assert collect_rows(clean_events(events_df, keep_null_ids=True), "event_id") == {
        (None,): 3,
        ("",): 1,
    }


def test_event_date_respects_dst_in_reporting_time_zone(spark):
    # New York is five hours behind UTC until 8 March 2026, and four from then on.
    events_df = make_df(
        spark,
        [event("winter", at(8, "04:30")), event("summer", at(9, "04:30"))],
        EVENT_SCHEMA,
    )
    assert collect_rows(
        clean_events(events_df, "America/New_York"), "event_id", "event_date"
    ) == bag(("winter", march(7)), ("summer", march(9)))


def test_dedup_uses_partial_aggregation_before_single_shuffle(spark):
    plan = get_physical_plan(
        clean_events(make_df(spark, 2 * [event("e", at(1))], EVENT_SCHEMA))
    )
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.split("Exchange")[1]
