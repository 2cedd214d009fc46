"""Tests for skew-aware join and ordering operators."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from eventstrata.operators.merge import find_new_rows
from eventstrata.operators.skew import (
    UNSPLIT_SLICE,
    build_hot_key_filter,
    filter_by,
    join_dimension,
    with_slices,
)
from eventstrata.operators.timelines import as_of_join, with_successor
from eventstrata.runtime import materialise
from tests.builders import at, bag, make_df, get_physical_plan, collect_rows

FACT_ROWS = [*(30 * [("hot",)]), *(30 * [("stranger",)]), (None,), ("cold",), ("lone",)]
DIMENSION_ROWS = [("hot", 1), ("cold", 2), (None, 3), ("idle", 4)]
EXPECTED_JOINED_ROWS = bag(
    *(30 * [("hot", 1), ("stranger", None)]), (None, None), ("cold", 2), ("lone", None)
)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def run_lookup_join(spark):
    return join_dimension(
        make_df(spark, FACT_ROWS, "k string"),
        make_df(spark, DIMENSION_ROWS, "k string, v int"),
        "k",
    )


def generate_timestamped_rows(seed, count):
    """Generate (key, timestamp, row ID) rows with many tied timestamps and multi-hour gaps."""
    rng = random.Random(seed)
    minute_offsets = [0, 0, 0, 1, 59, 60, 61, 600, 3000]
    return [
        (
            rng.choice("aaaab"),
            at(1) + timedelta(minutes=rng.choice(minute_offsets)),
            row_id,
        )
        for row_id in range(count)
    ]


def test_small_dimension_is_broadcast(spark):
    joined_df = run_lookup_join(spark)
    assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)
    assert collect_rows(joined_df) == EXPECTED_JOINED_ROWS


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_bypass_shuffle_in_large_dimension_join(spark):
    fact_df = make_df(spark, FACT_ROWS, "k string")
    assert set(collect_rows(fact_df.filter(build_hot_key_filter(fact_df, "k")))) == {
        ("hot",),
        ("stranger",),
    }
    joined_df = run_lookup_join(spark)
    assert collect_rows(joined_df) == EXPECTED_JOINED_ROWS
    key_partitions = collect_rows(
        joined_df.withColumn("task", spark_partition_id()), "k", "task"
    )
    assert (
        len([partition_id for key, partition_id in key_partitions if key == "hot"]) > 1
    )


@pytest.mark.usefixtures("either_size")
def test_filter_is_null_safe_and_keeps_hot_keys_distributed(spark):
    matched_rows = [("hot", None), (None, None), ("cold", "x")]
    unmatched_rows = [*(30 * [(None, "hot")]), ("cold", None)]
    df = make_df(
        spark,
        30 * matched_rows[:2] + matched_rows[2:] + unmatched_rows,
        "a string, b string",
    )
    keys_df = make_df(spark, [*matched_rows, ("idle", "x")], "a string, b string")
    assert collect_rows(filter_by(df, keys_df, "anti")) == bag(*unmatched_rows)
    matched_df = filter_by(df, keys_df, "semi")
    assert collect_rows(matched_df) == collect_rows(df) - bag(*unmatched_rows)
    key_partitions = collect_rows(
        matched_df.withColumn("task", spark_partition_id()), "a", "task"
    )
    assert (
        len([partition_id for key, partition_id in key_partitions if key == "hot"]) > 1
    )


def test_broadcast_semi_join_filters_large_table_before_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "8KB")
    small_df = materialise(
        make_df(spark, [("7",), ("7",), ("new",), (None,)], "k string"), "few"
    )
    large_df = materialise(
        spark.range(20_000).selectExpr("string(id) AS k", "id AS v"), "many"
    )
    joined_df = join_dimension(small_df, large_df, "k")
    new_rows_df = find_new_rows(small_df, large_df)
    for df in (joined_df, new_rows_df):
        assert re.search("BroadcastHashJoin .*LeftSemi", get_physical_plan(df))
    assert collect_rows(joined_df) == bag(
        ("7", 7), ("7", 7), ("new", None), (None, None)
    )
    assert collect_rows(new_rows_df) == bag(("new",), (None,))


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(TypeError, match="types of k differ"):
        join_dimension(
            make_df(spark, FACT_ROWS, "k string"), make_df(spark, [(7,)], "k int"), "k"
        )


@pytest.mark.usefixtures("as_if_large")
def test_rows_with_same_key_and_timestamp_are_split_across_slices(spark):
    df = make_df(
        spark, [("a", at(1), n) for n in range(400)], "k string, t timestamp, n int"
    )
    slices = [
        slice_id
        for _, slice_id in sorted(
            collect_rows(with_slices(df, "k", ["t", "n"]), "n", "slice")
        )
    ]
    assert slices == sorted(slices)
    assert max(map(slices.count, slices)) <= 100


@pytest.mark.usefixtures("as_if_large")
def test_only_hot_keys_are_split_into_hourly_slices(spark):
    timestamps = [at(1) + timedelta(minutes=20 * n) for n in range(30)]
    rows = [
        *(("busy", ts) for ts in timestamps),
        *(("quiet", ts) for ts in timestamps[::10]),
    ]
    sliced_df = with_slices(make_df(spark, rows, "k string, t timestamp"), "k", ["t"])
    slice_sizes = collect_rows(sliced_df, "k", "slice")
    assert slice_sizes.pop(("quiet", UNSPLIT_SLICE)) == 3
    assert list(slice_sizes.values()) == 10 * [3]


@pytest.mark.usefixtures("either_size")
def test_successors_match_reference_sort(spark):
    rows = sorted(generate_timestamped_rows(1, 80))
    expected = {
        row[2]: next_row[2] if next_row and next_row[0] == row[0] else None
        for row, next_row in zip(rows, [*rows[1:], None], strict=True)
    }
    result_df = with_successor(
        make_df(spark, rows, "k string, t timestamp, n int"), "k", ["t", "n"]
    )
    assert collect_rows(result_df, "n", "successor.n") == bag(*expected.items())


@pytest.mark.usefixtures("either_size")
def test_as_of_join_matches_brute_force_lookup(spark):
    events = [
        *generate_timestamped_rows(2, 80),
        (None, at(1), 80),
        ("stateless", at(1), 81),
    ]
    states = [row for row in generate_timestamped_rows(3, 14) if row[1] > at(1)]

    def get_state_as_of(key, ts):
        candidates = [state for state in states if state[0] == key and state[1] <= ts]
        return max(candidates)[2] if candidates else {"a": -1}.get(key)

    result_df = as_of_join(
        make_df(spark, events, "k string, t timestamp, n int"),
        make_df(
            spark, [*states, *states, ("a", None, -1)], "k string, t timestamp, s int"
        ),
        "k",
        "t",
    )
    assert collect_rows(result_df, "n", "state.s") == bag(
        *((n, get_state_as_of(k, t)) for k, t, n in events)
    )
