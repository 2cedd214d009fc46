"""Check that approximate results stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql.functions import col, length, lit, sha2

from eventstrata.operators import bloom, sketches
from eventstrata.plans import estimates
from eventstrata.plans.sql_terms import SILVER, UTC_DATE, aggregate_activity
from tests.builders import list_data_files, march, collect_rows
from tests.compare import run_duckdb_query


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, data_root, awkward_data, empty_data):
    data_dirs = {
        "sample": str(data_root / "sf0.1"),
        "awkward": awkward_data,
        "empty": empty_data,
    }
    return data_dirs[request.param]


def exact(folder, query):
    return [tuple(row.values()) for row in run_duckdb_query(folder, query).to_pylist()]


def test_approx_daily_users(spark, folder):
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_daily_users(spark, folder))
    }
    expected = exact(folder, f"FROM {aggregate_activity(SILVER)}")
    assert len(actual) == len(expected)
    for day, country, event_count, _, _, user_count in expected:
        assert actual[day, country] == (
            event_count,
            pytest.approx(user_count, rel=0.05, abs=2 * bool(user_count)),
        )


def test_approx_rolling_users(spark, folder):
    expected = exact(
        folder,
        f"""WITH visits AS (SELECT DISTINCT user_id, {UTC_DATE} AS day
                            FROM (FROM stored_events UNION ALL BY NAME FROM raw_events))
            SELECT d.day, count(DISTINCT user_id) FILTER (v.day > d.day - 7),
                   count(DISTINCT user_id)
            FROM (SELECT DISTINCT day FROM visits) d
            JOIN visits v ON v.day BETWEEN d.day - 27 AND d.day GROUP BY 1""",
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(estimates.approx_rolling_users(spark, folder))
    }
    assert actual == {
        row[0]: pytest.approx(row[1:], rel=0.05, abs=2) for row in expected
    }


def test_daily_sketch_is_compact_and_idempotent(spark, tmp_path):
    table = sketches.get_user_sketch_table(spark, str(tmp_path))
    events_df = spark.range(500_000).select(
        col("id").cast("string").alias("user_id"), lit(march(1)).alias("event_date")
    )
    for _ in range(2):
        sketches.update_user_sketches(table, events_df)
        (row,) = sketches.estimate_rolling_users(table.read()).collect()
        assert row.users_28d == pytest.approx(500_000, rel=0.05)
    assert table.read().select(length("users")).first()[0] < 20_000


def test_approx_purchase_quantiles(spark, folder):
    expected = exact(
        folder,
        f"""SELECT country, list(value ORDER BY value) FROM {SILVER}
            WHERE is_purchase AND NOT isnan(value) GROUP BY 1""",
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(estimates.approx_purchase_quantiles(spark, folder))
    }
    assert len(actual) == len(expected)
    for country, values in expected:
        count, *quantiles = actual[country]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def assert_heavy_users(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {row[0] for row in actual} >= {
        user for user, n in exact_counts.items() if n >= 0.005 * total
    }
    for user, estimate, total_rows in actual:
        assert exact_counts[user] >= 0.004 * total
        assert abs(estimate - exact_counts[user]) <= 0.001 * total
        assert total_rows == total


def test_approx_heavy_users(spark, folder):
    query = "SELECT user_id, count(*) FROM stored_events WHERE user_id IS NOT NULL GROUP BY 1"
    actual = collect_rows(estimates.approx_heavy_users(spark, folder))
    assert_heavy_users(actual, dict(exact(folder, query)))


@pytest.mark.parametrize("tasks", [1, 300])
def test_heavy_users_when_cardinality_exceeds_sketch_capacity(spark, tasks):
    # Three users: 0.5% of the rows clustered at the start, 0.5% spread out, and just under 0.4%.
    case_expr = "CASE WHEN id < 2000 THEN '' WHEN id % 199 = 0 THEN 'spread' WHEN id > 398400 THEN 'low'"
    events_df = spark.range(0, 400_000, 1, tasks).selectExpr(
        f"{case_expr} ELSE string(id) END AS user_id"
    )
    actual = collect_rows(sketches.estimate_heavy_users(events_df))
    assert {row[0] for row in actual} == {"", "spread"}
    assert_heavy_users(
        actual, {user: count for (user,), count in collect_rows(events_df).items()}
    )


def test_approx_seen_before(spark, folder):
    query = """SELECT DISTINCT event_id, EXISTS (FROM stored_events s WHERE s.event_id = r.event_id)
               FROM raw_events r WHERE event_id IS NOT NULL"""
    expected = dict(exact(folder, query))
    actual = collect_rows(estimates.approx_seen_before(spark, folder))
    assert sorted(event_id for event_id, _ in actual.elements()) == sorted(expected)
    assert all(
        maybe_seen is True for event_id, maybe_seen in actual if expected[event_id]
    )
    new_id_flags = [
        maybe_seen for event_id, maybe_seen in actual if not expected[event_id]
    ]
    assert sum(new_id_flags) <= 0.01 * len(new_id_flags) + 10


def test_bloom_filter_uses_under_three_bytes_per_id(spark, tmp_path):
    ids_df = spark.range(100_000).select(
        sha2(col("id").cast("string"), 256).alias("event_id")
    )
    bloom.write_id_filter(ids_df, str(tmp_path / "filter"))
    assert sum(path.stat().st_size for path in list_data_files(tmp_path)) < 3 * 100_000
