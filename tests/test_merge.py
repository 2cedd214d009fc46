"""Tests for merging batches into partitioned tables and for compaction."""

import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from eventstrata.operators.compaction import compact, get_partition_stats
from eventstrata.operators.impact import estimate_merge_size
from eventstrata.operators.merge import merge_by_date, merge_by_key
from eventstrata.operators.skew import SKEW_THRESHOLD_SETTING
from eventstrata.schemas import BRONZE_SCHEMA, EVENT_SCHEMA
from eventstrata.sources import files
from eventstrata.sources.table import DatedTable
from tests.builders import (
    at,
    bag,
    bronze_rows,
    write_corrupt_parquet,
    list_data_files,
    event,
    march,
    get_physical_plan,
    collect_rows,
)

parametrize_merge = pytest.mark.parametrize("merge", [merge_by_date, merge_by_key])


@pytest.fixture
def table(spark, tmp_path):
    return DatedTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)


def read_event_partitions(table):
    return collect_rows(table.read(), "event_id", "event_date")


@parametrize_merge
def test_merge_handles_missing_or_empty_table(spark, table, merge):
    assert merge(table, bronze_rows(spark)) == set()
    Path(table.folder(march(1))).mkdir(parents=True)
    assert merge(table, bronze_rows(spark, event("a", at(1)))) == {march(1)}
    assert read_event_partitions(table) == bag(("a", march(1)))


@parametrize_merge
def test_empty_batch_leaves_files_unchanged(spark, table, merge):
    table.replace(bronze_rows(spark, event("a", at(1))))
    files_before = list_data_files(table.path)
    assert merge(table, bronze_rows(spark)) == set()
    assert list_data_files(table.path) == files_before


@parametrize_merge
def test_unaffected_partitions_are_not_rewritten(spark, table, configure, merge):
    configure("spark.sql.sources.partitionOverwriteMode", "static")
    table.replace(bronze_rows(spark, event("a", at(1)), event("b", at(2))))
    files_before = list_data_files(table.folder(march(1)))
    merge(table, bronze_rows(spark, event("c", at(2))))
    assert list_data_files(table.folder(march(1))) == files_before
    assert read_event_partitions(table) == bag(
        ("a", march(1)), ("b", march(2)), ("c", march(2))
    )


@parametrize_merge
def test_batch_replaces_tied_rows_but_not_higher_ranked_rows(spark, table, merge):
    table.replace(
        bronze_rows(spark, *(event(key, at(1), user="stored") for key in "abc"))
    )
    batch_df = bronze_rows(
        spark,
        event("a", at(1), user="new"),
        event("b", at(1), 0.0, user="new"),
        event("c", at(1, "11:59"), 9.0, user="new"),
    )
    for _ in range(2):
        merge(table, batch_df)
        assert collect_rows(table.read(), "event_id", "user_id") == bag(
            ("a", "new"), ("b", "stored"), ("c", "stored")
        )


@parametrize_merge
def test_merge_preserves_existing_rows_in_null_date_partition(spark, table, merge):
    table.replace(bronze_rows(spark, event("a", None)))
    merge(table, bronze_rows(spark, event("b", None)))
    assert read_event_partitions(table) == bag(("a", None), ("b", None))


def compute_expected_merge(existing, batch, is_in_scope):
    """Deduplicate the batch together with in-scope existing rows, keeping the rest unchanged."""
    candidates = [(row, 0) for row in existing if is_in_scope(row)] + [
        (row, 1) for row in batch
    ]
    candidates.sort(
        key=lambda item: (item[0][3] or at(1, "00:00"), item[0][4], item[1])
    )
    latest_by_id = {row[0]: row for row, _ in candidates}
    return bag(
        *latest_by_id.values(), *(row for row in existing if not is_in_scope(row))
    )


# These thresholds allow broadcasting everything, only the conflicting IDs, and nothing.
@pytest.mark.parametrize("limit", ["15MB", "8KB", -1])
@parametrize_merge
def test_all_merge_strategies_match_reference_result(
    spark, table, configure, merge, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    configure(SKEW_THRESHOLD_SETTING, 50)
    rng = random.Random(5)
    ids = [None, "", *(f"{rng.getrandbits(64):x}" for _ in range(2000))]

    def make_random_event(event_id, last_day, user):
        ts = at(rng.randint(1, last_day), f"12:{rng.randrange(30):02}")
        return event(
            event_id, rng.choice([*(9 * [ts]), None]), rng.choice([0.0, 1.0]), user
        )

    existing = [
        make_random_event(rng.choice(["hot", *rng.sample(ids, 2)]), 6, "old")
        for _ in range(2400)
    ]
    batch = [
        make_random_event(event_id, 4, "new")
        for event_id in ["hot", "fresh", *ids[:60]]
    ]
    table.replace(bronze_rows(spark, *existing))
    merge(table, bronze_rows(spark, *batch))

    def get_scope_key(row):
        return row[0] if merge is merge_by_key else row[3] and row[3].date()

    batch_keys = set(map(get_scope_key, batch))
    expected = compute_expected_merge(
        existing, batch, lambda row: get_scope_key(row) in batch_keys
    )
    assert collect_rows(table.read(), *EVENT_SCHEMA.names) == expected


@parametrize_merge
def test_non_conflicting_rows_are_not_shuffled(
    spark, table, configure, monkeypatch, merge
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4KB")
    table.replace(
        bronze_rows(spark, *(event(f"e{n}", at(1), float(n)) for n in range(3000)))
    )
    captured_dfs = []
    monkeypatch.setattr(
        DatedTable, "replace", lambda _, df, *__, **___: captured_dfs.append(df)
    )
    merge(table, bronze_rows(spark, event("e1", at(1))))
    plan_above_first_scan = get_physical_plan(captured_dfs[0]).partition("FileScan")[0]
    assert "LeftAnti" in plan_above_first_scan
    assert "Exchange" not in plan_above_first_scan


def test_upsert_above_broadcast_threshold_avoids_shuffling_unmatched_rows(
    spark, table, configure, monkeypatch
):
    # A filter this small also yields false positives for many duplicate IDs not in the batch.
    configure("spark.sql.autoBroadcastJoinThreshold", 200)
    configure(SKEW_THRESHOLD_SETTING, 50)
    ids = [None, "", *(f"e{n}" for n in range(1500))]
    existing = [
        event(key, at(day), user="old") for key in ids + 60 * [None] for day in (1, 3)
    ]
    batch = [
        event(key, at(2 + n % 3), user="new")
        for n, key in enumerate(["fresh", *ids[:300]])
    ]
    table.replace(bronze_rows(spark, *existing))
    plans, original_replace = [], DatedTable.replace

    def replace_spy(self, df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        original_replace(self, df, *args, **kwargs)

    monkeypatch.setattr(DatedTable, "replace", replace_spy)
    batch_ids = {row[0] for row in batch}
    expected = compute_expected_merge(existing, batch, lambda row: row[0] in batch_ids)
    for _ in range(2):
        merge_by_key(table, bronze_rows(spark, *batch).withColumn("block", lit(0)))
        assert collect_rows(table.read(), *EVENT_SCHEMA.names) == expected
    assert "Exchange" not in plans[0].partition("FileScan")[0]


def test_upsert_without_broadcasts_shuffles_by_id_once(
    spark, table, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table.replace(bronze_rows(spark, *(event(f"e{n}", at(1)) for n in range(100))))
    captured_dfs = []
    monkeypatch.setattr(
        DatedTable, "replace", lambda _, df, *__, **___: captured_dfs.append(df)
    )
    merge_by_key(table, bronze_rows(spark, event("e1", at(1))))
    plan = get_physical_plan(captured_dfs[0])
    assert (plan.count("Exchange"), plan.count("FileScan")) == (2, 2)


def test_cleared_partition_is_not_listed_or_rewritten_until_repopulated(
    spark, tmp_path
):
    table = DatedTable(spark, str(tmp_path / "a table"), BRONZE_SCHEMA)
    table.replace(
        bronze_rows(spark, event("a", at(1)), event("b", None), event("c", at(3)))
    )
    table.replace(bronze_rows(spark), {march(1), None})
    files_after_clear = list_data_files(table.path)
    table.replace(bronze_rows(spark), {march(1), None})
    assert (table.dates(), list_data_files(table.path)) == (
        {march(3)},
        files_after_clear,
    )
    table.append(bronze_rows(spark, event("d", at(1))))
    table.replace(bronze_rows(spark, event("e", None)))
    assert table.dates() == {march(1), None, march(3)}


def test_partition_with_out_of_range_date_is_ignored(spark, table):
    table.replace(bronze_rows(spark, event("a", at(1))))
    Path(table.path, "event_date=0000-12-31").mkdir()
    merge_by_date(table, bronze_rows(spark, event("b", at(1))))
    assert read_event_partitions(table) == bag(("a", march(1)), ("b", march(1)))


def test_partition_is_cleared_when_all_rows_are_superseded(spark, table):
    table.replace(bronze_rows(spark, event("a", at(1)), event("a", at(2))))
    merge_by_date(
        table, bronze_rows(spark, event("a", at(1, "13:00")), event("b", at(2)))
    )
    assert read_event_partitions(table) == bag(("a", march(2)), ("b", march(2)))
    assert spark.read.parquet(table.path).count() == 2


@pytest.mark.parametrize(
    ("merge", "days"), [(merge_by_date, [1, 2]), (merge_by_key, [2])]
)
def test_merge_handles_changed_event_date(spark, table, merge, days):
    table.replace(bronze_rows(spark, event(None, at(1))))
    merge(table, bronze_rows(spark, event(None, at(2))))
    assert read_event_partitions(table) == bag(*((None, march(day)) for day in days))


def test_upsert_preserves_duplicate_ids_not_in_batch(spark, table):
    table.replace(bronze_rows(spark, event("a", at(1)), event("a", at(1, "13:00"))))
    merge_by_key(table, bronze_rows(spark, event("b", at(1))))
    assert collect_rows(table.read(), "event_id") == {("a",): 2, ("b",): 1}


def test_rerun_recovers_from_interruption_before_partition_is_cleared(
    spark, table, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    table.replace(bronze_rows(spark, event("a", at(1)), event("b", at(2))))
    batch_df = bronze_rows(spark, event("a", at(2)))
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(files, "exists", raise_interrupted)
        merge_by_key(table, batch_df)
    assert read_event_partitions(table) == bag(
        ("a", march(1)), ("a", march(2)), ("b", march(2))
    )
    merge_by_key(table, batch_df)
    assert read_event_partitions(table) == bag(("a", march(2)), ("b", march(2)))


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(bronze_rows(spark, event("a", at(1))))
    files_before = list_data_files(table.path)
    failing_df = table.read().withColumn(
        "value", raise_error("made-up fault").cast("double")
    )
    with pytest.raises(SparkRuntimeException, match="made-up fault"):
        table.replace(failing_df, {march(1)})
    assert list_data_files(table.path) == files_before


@parametrize_merge
def test_merge_fails_on_corrupt_file_without_modifying_table(
    spark, table, configure, merge
):
    configure("spark.sql.files.ignoreCorruptFiles", True)
    table.replace(bronze_rows(spark, event("a", at(1))))
    write_corrupt_parquet(table.folder(march(1)))
    files_before = list_data_files(table.path)
    with pytest.raises(Py4JJavaError, match="damaged.parquet"):
        merge(table, bronze_rows(spark, event("b", at(1))))
    assert list_data_files(table.path) == files_before


def test_unaffected_partitions_are_not_read(spark, table):
    table.replace(bronze_rows(spark, event("a", at(1)), event("b", at(2), 2.5)))
    write_corrupt_parquet(table.folder(march(1)))
    batch_df = bronze_rows(spark, event("c", at(2)), event("d", None))
    assert collect_rows(estimate_merge_size(table, batch_df)) == bag(
        (march(2), 1, 1, 2.5), (None, 1, 0, 0.0)
    )
    assert merge_by_date(table, batch_df) == {march(2), None}


@pytest.mark.parametrize("adaptive", [True, False])
def test_large_partition_is_written_by_multiple_tasks(
    spark, table, configure, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8KB")
    table.replace(
        bronze_rows(spark, *(event(f"e{n}", at(1), float(n)) for n in range(5000)))
    )
    rows_per_file = collect_rows(table.read(positions=True), "_file").values()
    assert sum(rows_per_file) == 5000
    assert max(rows_per_file) <= 1500


def test_merge_rejects_unpartitioned_table(spark, table):
    df = bronze_rows(spark, event("a", at(1)))
    df.write.parquet(table.path)
    with pytest.raises(ValueError, match="not partitioned"):
        merge_by_date(table, df)


@parametrize_merge
def test_schema_evolution_adds_and_preserves_columns(spark, table, merge):
    table.replace(bronze_rows(spark, event("a", at(1)), event("b", at(2))))
    merge(
        table, bronze_rows(spark, event("c", at(2))).select(lit("x").alias("a.b"), "*")
    )
    merge(table, bronze_rows(spark, event("d", at(2))))
    assert collect_rows(table.read_evolved(), "event_id", "`a.b`") == bag(
        ("a", None), ("b", None), ("c", "x"), ("d", None)
    )


@pytest.mark.parametrize("large", [False, True])
def test_compaction_minimises_file_count(request, spark, table, large):
    if large:
        request.getfixturevalue("as_if_large")
    for part in range(4):
        rows = [*(6 * [event("copy", at(1))]), event(f"undated-{part}", None)]
        table.append(bronze_rows(spark, *rows).withColumn("part", lit(part)))
    table.append(
        bronze_rows(spark, event("alone", at(2)), *(11 * [event("oversize", at(3))]))
    )
    rows_before = collect_rows(table.read_evolved())
    already_compact_files = list_data_files(table.folder(march(2)))

    assert compact(table, max_rows=10) == {None, march(1), march(3)}
    assert collect_rows(get_partition_stats(table), "event_date", "files") == bag(
        (None, 1), (march(1), 3), (march(2), 1), (march(3), 2)
    )
    assert max(collect_rows(table.read(positions=True), "_file").values()) == 10
    assert collect_rows(table.read_evolved()) == rows_before
    assert list_data_files(table.folder(march(2))) == already_compact_files
    assert compact(table, max_rows=10) == set()
