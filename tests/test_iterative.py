"""Check operators that iterate to convergence against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import groupby, pairwise

import pytest

from eventstrata.operators import reach
from eventstrata.operators.clipping import clip_purchase_values
from eventstrata.operators.identity import resolve_identities
from eventstrata.operators.reach import compute_purchase_probability
from eventstrata.plans import purchases
from eventstrata.plans.sql_terms import SILVER
from tests.builders import bag, make_df, collect_rows
from tests.compare import run_duckdb_query


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_data):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    request.getfixturevalue("as_if_large")
    return awkward_data


def assert_close(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    for key, expected_values in expected.items():
        assert actual[key] == pytest.approx(expected_values, rel=1e-9, abs=1e-11), key


def reference_clipped_stats(values: list[float]) -> tuple:
    retained, iterations = [Fraction(value) for value in values], 0
    while len(retained) > 1:
        mean, variance = statistics.mean(retained), statistics.variance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    stats = map(float, (statistics.mean(retained), min(retained), max(retained)))
    return len(values), len(retained), *stats, iterations


def test_clipping_query_matches_reference(spark, folder):
    query = f"SELECT country, list(value) FROM {SILVER} WHERE is_purchase AND isfinite(value)"
    country_amounts = zip(
        *run_duckdb_query(folder, f"{query} GROUP BY 1").to_pydict().values(),
        strict=True,
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(purchases.purchase_value_clipping(spark, folder))
    }
    assert_close(
        actual,
        {
            country: reference_clipped_stats(amounts)
            for country, amounts in country_amounts
        },
    )


@pytest.mark.parametrize(
    "max_values", [1_000, 3, 0], ids=["in tasks", "mixed", "across tasks"]
)
def test_clipping_strategies_match_reference(spark, max_values):
    amounts = {
        "lone": [5.0],
        "equal": 7 * [0.1],
        "exactly at the limit": [-1.0, *(17 * [0.0]), 1.0],
        "one outlier hides the next": [*(10 * [1.0, 2.0, 3.0]), -40.0, 1e3, 1e6],
    }
    rows = [
        (country, "PURCHASE", value)
        for country in amounts
        for value in amounts[country]
    ]
    ignored_rows = [
        ("lone", "VIEW", 1.0),
        *(("none", "PURCHASE", float(x)) for x in ("nan", "-inf")),
    ]
    silver_df = make_df(
        spark, rows + ignored_rows, "country string, event_type string, value double"
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(clip_purchase_values(silver_df, max_values))
    }
    assert_close(
        actual,
        {
            country: reference_clipped_stats(values)
            for country, values in amounts.items()
        },
    )
    assert actual["one outlier hides the next"][-1] == 3


def reference_purchase_probability(transition_counts: Counter) -> dict:
    totals = Counter()
    for (country, event_type, _), count in transition_counts.items():
        totals[country, event_type] += count
    probabilities = {}
    for _ in range(1_000):
        updated = defaultdict(float)
        for (country, event_type, next_type), count in transition_counts.items():
            probability = (
                1.0
                if event_type == "PURCHASE"
                else probabilities.get((country, next_type), 0.0)
            )
            updated[country, event_type] += (
                probability * count / totals[country, event_type]
            )
        probabilities = updated
    return {state: (total, probabilities[state]) for state, total in totals.items()}


def test_purchase_probability_query_matches_reference(spark, folder):
    events = run_duckdb_query(
        folder,
        f"""SELECT * FROM {SILVER} WHERE user_id <> '' AND event_type IS NOT NULL
            ORDER BY user_id, event_ts, event_id NULLS FIRST""",
    ).to_pylist()
    transition_counts = Counter()
    for _, user_events in groupby(events, key=lambda row: row["user_id"]):
        for row, next_row in pairwise([*user_events, None]):
            same_session = next_row and next_row["event_ts"] - row[
                "event_ts"
            ] <= timedelta(minutes=30)
            transition_counts[
                row["country"],
                row["event_type"],
                next_row["event_type"] if same_session else None,
            ] += 1
    actual = collect_rows(purchases.purchase_reach_probability(spark, folder))
    assert_close(
        {row[:2]: row[2:] for row in actual},
        reference_purchase_probability(transition_counts),
    )


@pytest.mark.parametrize("max_direct_types", [1_000, 2], ids=["direct", "eliminated"])
def test_purchase_probability_strategies_match_reference(spark, max_direct_types):
    transition_counts = Counter(
        {
            ("FR", "VIEW", "VIEW"): 50,
            ("FR", "VIEW", "CLICK"): 1,
            ("FR", "VIEW", None): 9,
            ("FR", "CLICK", "VIEW"): 1,
            ("FR", "CLICK", "PURCHASE"): 20,
            ("FR", "CLICK", ""): 9,
            ("FR", "", None): 9,
            ("FR", "PURCHASE", "VIEW"): 20,
            ("DE", "VIEW", None): 1,
        }
    )
    transitions_df = make_df(
        spark,
        [(*transition, count) for transition, count in transition_counts.items()],
        "country string, event_type string, next_type string, steps bigint",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(
            compute_purchase_probability(transitions_df, max_direct_types)
        )
    }
    assert_close(actual, reference_purchase_probability(transition_counts))
    assert actual["FR", ""][1] == actual["DE", "VIEW"][1] == 0.0


def test_cycle_with_low_exit_probability_needs_no_extra_iterations(spark, monkeypatch):
    calls, original_bypassing = [], reach._bypassing
    monkeypatch.setattr(
        reach, "_bypassing", lambda *args: calls.append(1) or original_bypassing(*args)
    )
    transitions = [
        ("A", "B", 1000),
        ("B", "A", 2997),
        ("B", "PURCHASE", 1),
        ("B", None, 2),
    ]
    transitions += [("PURCHASE", None, 1), *((f"rare {n}", "A", 1) for n in range(200))]
    transitions_df = make_df(
        spark,
        [("FR", *transition) for transition in transitions],
        "country string, event_type string, next_type string, steps bigint",
    )
    actual = collect_rows(
        compute_purchase_probability(transitions_df, max_direct_types=1), "probability"
    )
    assert sorted(probability for (probability,) in actual.elements()) == pytest.approx(
        [1 / 3] * 202 + [1]
    )
    assert len(calls) == 2


@pytest.mark.parametrize("large", [False, True])
def test_resolves_identities_in_chain_and_star_graphs(request, spark, large):
    if large:
        request.getfixturevalue("as_if_large")
    ascending_ids = [f"a{n:03}" for n in range(70)]
    shuffled_ids = random.Random(1).sample([f"s{n}" for n in range(70)], 70)
    star_ids = [f"w{n}" for n in range(70)]
    edges = [
        *pairwise(ascending_ids),
        *pairwise(shuffled_ids),
        (shuffled_ids[0], shuffled_ids[35]),
    ]
    rows = [("+".join(edge), user) for edge in edges for user in edge]
    rows += [("storm", user) for user in [*star_ids, *star_ids, "", None]]
    rows += [(event_id, user) for event_id in ("", None) for user in ("x", "y")]

    identities_df = resolve_identities(
        make_df(spark, rows, "event_id string, user_id string")
    )
    components = (ascending_ids, shuffled_ids, star_ids, ["x"], ["y"])
    assert collect_rows(identities_df) == bag(
        *((user, min(ids), len(ids)) for ids in components for user in ids)
    )
