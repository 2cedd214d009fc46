"""Boundary tests for each report, using small synthetic inputs and hand-computed results.

The 2nd, 9th and 16th of March 2026 are Mondays.
"""

import math

import pytest

from eventstrata.plans.catalogue import discover_queries
from tests.awkward import write_dataset
from tests.builders import to_json_line, at, bag, event, march, collect_rows

FRENCH_USERS = [(user, "FR", "2026-03-02") for user in "uvwxyz"]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, *columns, **tables):
        result_df = discover_queries()[name](spark, write_dataset(tmp_path, **tables))
        return collect_rows(result_df, *columns)

    return run_report


def view(user, ts):
    return event(f"{user} {ts}", ts, user=user)


def purchase(user, ts, value=1.0):
    return event(f"{user} {ts}", ts, value, user, "PURCHASE")


def add_ingestion_date(day, *events):
    return [(*row, march(day)) for row in events]


def test_sessions_split_on_gaps_over_thirty_minutes(report):
    events = [
        view("u", at(2, "23:45")),
        purchase("u", at(3, "00:15"), 4.0),
        view("u", at(3, "00:45:00.000001")),
        view("", at(2)),
        view("u", None),
    ]
    assert report("user_sessions", stored_events=events) == bag(
        ("u", 1, at(2, "23:45"), at(3, "00:15"), 2, 1, 4.0),
        ("u", 2, events[2][3], events[2][3], 1, 0, 0.0),
    )


def test_burst_window_excludes_sixty_second_boundary(report):
    base_events = [
        event(f"{user}{n}", at(2, "23:59:30"), user=user)
        for user in "uv"
        for n in range(9)
    ]
    events = [
        *base_events,
        view("u", at(3, "00:00:29.999999")),
        view("v", at(3, "00:00:30")),
    ]
    assert report("burst_users", stored_events=events) == bag(
        ("u", 10, 10, at(2, "23:59:30"), True), ("v", 10, 9, at(2, "23:59:30"), False)
    )


def test_lifetime_streak_resets_after_inactive_day(report):
    events = [view("u", at(day)) for day in (2, 3, 5, 6, 7)]
    events += [purchase("u", at(3, "13:00"), 5.0), purchase("u", at(5, "13:00"), -2.0)]
    assert report(
        "user_lifetime_summary", stored_events=[*events, view("v", at(2))]
    ) == bag(
        ("u", at(2), at(7), 7, 5, 3, 2, 3.0, at(5, "13:00")),
        ("v", at(2), at(2), 1, 1, 1, 0, 0.0, None),
    )


def test_rollup_counts_distinct_users_at_every_grain(report):
    events = [view("u", at(8)), purchase("u", at(9)), event(None, at(9), user="")]
    assert report(
        "activity_rollup", stored_events=events, user_ref=FRENCH_USERS
    ) == bag(
        ("week_country", march(2), "FR", 1, 1.0, 0, 1),
        ("week_country", march(9), "FR", 1, 1.0, 1, 1),
        ("week_country", march(9), "UNKNOWN", 0, 1.0, 0, 1),
        ("week", march(2), None, 1, 1.0, 0, 1),
        ("week", march(9), None, 1, 2.0, 1, 2),
        ("country", None, "FR", 2, 2.0, 1, 1),
        ("country", None, "UNKNOWN", 0, 1.0, 0, 1),
        ("total", None, None, 2, 3.0, 1, 2),
    )


def test_rolling_active_users_use_7_and_28_day_windows(report):
    active_day_by_user = {"": 1, "b": 7, "c": 8, "d": 28, None: 29}
    events = [view(user, at(day)) for user, day in active_day_by_user.items()]
    columns = ("event_date", "users_1d", "users_7d", "users_28d", "stickiness")
    assert report("rolling_active_users", *columns, stored_events=events) == bag(
        (march(1), 1, 1, 1, 1.0),
        (march(7), 1, 2, 2, 1 / 2),
        (march(8), 1, 2, 3, 1 / 3),
        (march(28), 1, 1, 4, 1 / 4),
        (march(29), 0, 1, 3, 0.0),
    )


def test_growth_distinguishes_retained_from_reactivated_users(report):
    events = [view("u", at(8)), view("u", at(9)), view("v", at(2)), view("v", at(16))]
    assert report("weekly_user_growth", stored_events=events) == bag(
        (march(2), 2, 2, 0, 0, 0), (march(9), 1, 0, 1, 0, 1), (march(16), 1, 0, 0, 1, 1)
    )


def test_cohort_age_increments_after_seven_days(report):
    events = [
        purchase("u", at(1)),
        purchase("u", at(8), 12.0),
        purchase("v", at(9), -6.0),
    ]
    events.append(view("w", at(2)))
    assert report(
        "signup_cohort_retention", stored_events=events, user_ref=FRENCH_USERS
    ) == bag(
        (march(2), 0, 6, 2, 2 / 6, 12.0, 2.0), (march(2), 1, 6, 1, 1 / 6, -6.0, 1.0)
    )


def test_volume_at_exactly_three_standard_deviations_is_not_anomalous(report):
    # A 14-day baseline with a mean of 10 and a standard deviation of 2.
    baseline = [15, 5, 11, 9] + 10 * [10]
    last_day_counts = {"at top": 16, "above": 17, "at bottom": 4, "below": 3}
    events = [
        event(f"{user} {n}", at(day), user=user)
        for user, count in last_day_counts.items()
        for day, daily_count in enumerate([*baseline, count], start=1)
        for n in range(daily_count)
    ]
    users = [(user, user, None) for user in last_day_counts]
    assert report(
        "daily_volume_anomalies", stored_events=events, user_ref=users
    ) == bag(
        (march(15), "at top", 16, 10.0, 2.0, "normal"),
        (march(15), "above", 17, 10.0, 2.0, "spike"),
        (march(15), "at bottom", 4, 10.0, 2.0, "normal"),
        (march(15), "below", 3, 10.0, 2.0, "drop"),
    )


def test_funnel_steps_require_strictly_increasing_timestamps(report):
    step_minutes = {
        "u": (1, 2, 3),
        "v": (1, 1, 3),
        "w": (1, 2, 2),
        "x": (2, 1, 3),
        "": (1, 2, 3),
    }
    events = [
        event(
            f"{user} {event_type}", at(2, f"12:0{minute}"), user=user, kind=event_type
        )
        for user, minutes in step_minutes.items()
        for event_type, minute in zip(("VIEW", "CLICK", "PURCHASE"), minutes)
    ]
    result = report("purchase_funnel", stored_events=events, user_ref=FRENCH_USERS)
    assert result == bag((march(2), "FR", 4, 2, 1, 0.25))


def test_days_to_first_purchase_counts_each_buyer_once(report):
    purchase_days = [
        ("u", 1),
        ("u", 2),
        ("u", 20),
        ("v", 3),
        ("w", 5),
        ("x", 11),
        ("y", 1),
    ]
    events = [purchase(user, at(day)) for user, day in purchase_days]
    result = report(
        "days_to_first_purchase", stored_events=events, user_ref=FRENCH_USERS
    )
    assert result == bag(("FR", 4, 3.25, 1, 9))


def test_survival_keeps_users_at_risk_through_last_observed_day(report):
    signups = {"u": "03-01", "v": "02-27", "w": "02-27", "x": "02-28", "early": "01-04"}
    users = [(user, "FR", f"2026-{day}") for user, day in signups.items()]
    events = [
        purchase(user, at(day))
        for user, day in (("u", 1), ("v", 1), ("w", 2), ("early", 1))
    ]
    assert report(
        "first_purchase_survival", stored_events=events, user_ref=users
    ) == bag(("FR", 0, 4, 1, 0.75), ("FR", 2, 2, 1, 0.375))


def test_top_spenders_breaks_ties_by_lowest_user_id(report):
    amounts = {
        "nan": math.nan,
        **{f"u{n}": 100.0 - n for n in range(8)},
        "b": 5.004,
        "a": 5.0,
    }
    events = [
        purchase(user, at(2), value) for user, value in (*amounts.items(), ("", 900.0))
    ]
    result = report("top_spenders", "place", "user_id", stored_events=events)
    assert result == bag((1, "nan"), *((n + 2, f"u{n}") for n in range(8)), (10, "a"))


def test_duplicate_audit_classifies_copies_conflicts_and_moves(report):
    first_batch = [
        event("", None, None),
        event("case", at(1)),
        event("moved", at(1)),
        event(None, at(1)),
    ]
    second_batch = [
        first_batch[0],
        event("case", at(1), kind="view"),
        event("moved", at(2)),
        first_batch[3],
    ]
    events = add_ingestion_date(
        3, *first_batch, event("once", at(1))
    ) + add_ingestion_date(4, *second_batch)
    assert report("duplicate_audit", raw_events=events) == bag(
        ("", 2, 1, 0, march(3), march(4), "exact_copy"),
        ("case", 2, 2, 1, march(3), march(4), "conflict"),
        ("moved", 2, 2, 2, march(3), march(4), "moved"),
    )


def test_profile_counts_nans_and_signed_zeros_as_one_distinct_value_each(report):
    id_value_pairs = [
        ("a", 0.0),
        ("A", -0.0),
        ("", math.nan),
        (None, math.nan),
        (" ", None),
    ]
    events = add_ingestion_date(
        3, *(event(event_id, None, value) for event_id, value in id_value_pairs)
    )
    assert report("feed_column_profile", raw_events=events) == bag(
        (march(3), "event_id", 5, 1, 1, 4),
        (march(3), "user_id", 5, 0, 0, 1),
        (march(3), "event_type", 5, 0, 0, 1),
        (march(3), "event_ts", 5, 5, 0, 0),
        (march(3), "value", 5, 1, 0, 2),
    )


def test_late_arrival_profile_counts_duplicates_and_future_dated_events(report):
    row = event("a", at(3, "23:59:59"))
    events = (
        add_ingestion_date(2, row)
        + add_ingestion_date(3, row, row, event("b", None))
        + add_ingestion_date(6, row)
    )
    assert report("late_arrival_profile", raw_events=events) == bag(
        (march(3), -1, 1, 0.25), (march(3), 0, 2, 0.75), (march(3), 3, 1, 1.0)
    )


def test_quality_report_classifies_files_by_bad_record_rate(report):
    files = {
        "good": [to_json_line(event("a", at(2)))],
        "bad": ["junk"],
        "blank": ["", "[]"],
    }
    files["mixed"] = ['[{}, {"value": "x"}]']
    lines = [(name, march(2), line) for name in files for line in files[name]]
    assert report("ingest_quality_report", event_lines=lines) == bag(
        ("good", 1, 0, 0.0, "all_good"),
        ("bad", 1, 1, 1.0, "all_bad"),
        ("mixed", 2, 1, 0.5, "some_bad"),
        (None, 4, 2, 0.5, "some_bad"),
    )


def test_change_log_reports_first_matching_action(report):
    batch = {
        "insert": event("new", at(2)),
        "ignore": event("a", at(2), None),
        "unchanged": event(None, at(2), kind="view"),
        "move": event("b", at(3), 0.0),
        "update": event("c", at(2), math.nan),
    }
    existing = [event(event_id, at(2)) for event_id in (None, "a", "b", "c")] + [
        event("a", at(1))
    ]
    tables = {
        "stored_events": existing,
        "raw_events": add_ingestion_date(4, *batch.values()),
    }
    result = report("merge_change_log", "action", "event_id", **tables)
    assert result == bag(*((action, row[0]) for action, row in batch.items()))


def test_restatement_ignores_changes_within_tolerance_and_new_dates(report):
    existing = [
        event("a", at(2)),
        event("b", at(3)),
        event("c", at(4)),
        event("d", at(5), math.nan),
    ]
    batch = [
        event("a", at(2), 1.0005),
        event("b", at(3), 1.002),
        event("c", at(9)),
        existing[3],
    ]
    batch.append(event(None, at(4), 0.0, user=None))
    assert report(
        "gold_restatement",
        stored_events=existing,
        raw_events=add_ingestion_date(9, *batch),
    ) == bag(
        (march(3), "UNKNOWN", 1, 1, 1.0, 1.002, 0, 0, 1, 1),
        (march(4), "UNKNOWN", 1, 0, 1.0, 0.0, 0, 0, 1, 0),
    )


def test_revision_history_tracks_added_and_retracted_events(report):
    events = add_ingestion_date(
        2, event("a", at(2)), event("b", at(2)), event(None, at(2))
    )
    events += add_ingestion_date(3, event("a", at(2, "13:00"))) + add_ingestion_date(
        4, event("b", at(3))
    )
    assert report("gold_revision_history", raw_events=events) == bag(
        (march(2), march(2), 2, 0, 2, 2.0),
        (march(2), march(4), 0, 1, 1, 1.0),
        (march(3), march(4), 1, 0, 1, 1.0),
    )


def test_expectations_count_violations_per_rule(report):
    events = [
        view("u", at(2)),
        event("", at(2), math.inf, kind="VIEW "),
        view(None, at(2)),
    ]
    events += [purchase("v", at(2), 0.0), view("later", at(2))]
    tables = {
        "stored_events": events,
        "user_ref": [*FRENCH_USERS, ("later", None, "2026-03-03")],
    }
    assert report("silver_expectations", "rule", "violations", **tables) == bag(
        ("has_event_id", 1),
        ("has_user_id", 1),
        ("has_tidy_type", 1),
        ("has_finite_value", 1),
        ("has_country", 2),
        ("is_not_before_signup", 1),
        ("is_not_a_free_purchase", 1),
    )


def test_user_deduplication_keeps_earliest_signup(report):
    users = [
        ("u", "AT", "2026-03-02"),
        ("u", "", "2026-03-01"),
        ("u", "AA", "2026-02-30"),
    ]
    users += [("v", "b", None), ("v", "Z", ""), ("v", None, None), ("", "FR", None)]
    result = report("user_dimension", user_ref=users)
    assert result == bag(("u", None, march(1), 3), ("v", "Z", None, 3))


USER_UPDATES = [
    (1, "u", "DE", None, at(5)),
    (2, "u", "FR", None, at(3)),
    (3, "u", "", None, at(5)),
    (3, "u", "", None, at(5)),
    (4, "new", "BR", None, at(4)),
]


def test_country_history_merges_consecutive_periods_with_same_country(report):
    assert report(
        "user_country_history", user_ref=FRENCH_USERS[:1], user_updates=USER_UPDATES
    ) == bag(
        ("u", 1, "FR", None, at(5)),
        ("u", 2, "UNKNOWN", at(5), None),
        ("new", 1, "BR", at(4), None),
    )


def test_update_effective_timestamp_is_inclusive(report):
    before_update_ts = at(5, "11:59:59.999999")
    events = [
        view("u", at(2)),
        view("u", before_update_ts),
        view("u", at(5)),
        view("new", at(3)),
    ]
    tables = {
        "stored_events": events,
        "user_ref": FRENCH_USERS,
        "user_updates": USER_UPDATES,
    }
    assert report(
        "silver_country_as_of", "event_ts", "country", "update_id", **tables
    ) == bag(
        (at(2), "FR", None),
        (before_update_ts, "FR", 2),
        (at(5), "UNKNOWN", 3),
        (at(3), "UNKNOWN", None),
    )


def test_unknown_countries_are_classified_by_cause(report):
    users = [*FRENCH_USERS, ("blank", "", None), ("named", "UNKNOWN", None)]
    events = [
        view(user, at(2)) for user in (None, "", "U", "blank", "named", "u", "v", "w")
    ]
    assert report(
        "unknown_country_causes", stored_events=events, user_ref=users
    ) == bag(
        (march(2), "no_user", 2, 1, 2 / 8),
        (march(2), "unlisted", 1, 1, 1 / 8),
        (march(2), "no_country", 2, 2, 2 / 8),
        (march(2), "known", 3, 3, 3 / 8),
    )


def test_user_id_near_misses_differ_by_whitespace_case_or_leading_zeros(report):
    users = [(user, None, None) for user in ("u", "007", "07", "0x")]
    events = [view(user, at(2)) for user in (" U ", "7", "07", "x", " ", None)]
    result = report("user_id_near_misses", stored_events=events, user_ref=users)
    assert result == bag((" U ", "u", 1, 1), ("7", "007", 2, 1))
