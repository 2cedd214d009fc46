"""Tests for recovery from interrupted partition commits and for temporary data cleanup."""

import shutil
from pathlib import Path

import pytest

from eventstrata.jobs.user_table import UserTable
from eventstrata.operators.merge import merge_by_date, merge_by_key
from eventstrata.runtime import (
    materialise,
    get_shared_folder,
    run_concurrently,
    temporary_data,
)
from eventstrata.schemas import BRONZE_SCHEMA, USER_SCHEMA, USER_UPDATE_SCHEMA
from eventstrata.sources.table import DatedTable
from tests.builders import (
    at,
    bag,
    bronze_rows,
    list_data_files,
    event,
    make_df,
    march,
    collect_rows,
)

EXISTING_EVENTS = [event("a", at(1)), event("b", at(2)), event("c", at(3))]
BATCH = [event("late", at(1)), event("later", at(2))]
EXPECTED_MERGED_IDS = bag(*((row[0],) for row in EXISTING_EVENTS + BATCH))


@pytest.fixture
def table(spark, tmp_path):
    bronze_table = DatedTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)
    bronze_table.replace(bronze_rows(spark, *EXISTING_EVENTS))
    return bronze_table


def write_staging_files(table, *events):
    """Write events to a staging directory, as Spark does just before committing partitions."""
    staging_dir = Path(table.path) / ".spark-staging-killed"
    bronze_rows(table.spark, *events).write.partitionBy("event_date").parquet(
        str(staging_dir)
    )
    return staging_dir


@pytest.fixture
def half_swapped(table):
    """Simulate a merge of BATCH interrupted just after deleting the first old partition."""
    write_staging_files(table, *EXISTING_EVENTS[:2], *BATCH)
    shutil.rmtree(table.folder(march(1)))
    return table


def test_reads_return_all_rows_after_interrupted_commit(half_swapped):
    files_before = list_data_files(half_swapped.path)
    assert half_swapped.dates() == {march(1), march(2), march(3)}
    assert collect_rows(half_swapped.read(), "event_id") == EXPECTED_MERGED_IDS
    assert collect_rows(half_swapped.read_evolved(), "event_id") == EXPECTED_MERGED_IDS
    assert list_data_files(half_swapped.path) == files_before


@pytest.mark.parametrize("merge", [merge_by_date, merge_by_key])
def test_rerun_recovers_interrupted_merge(spark, half_swapped, merge):
    merge(half_swapped, bronze_rows(spark, *BATCH))
    assert (
        collect_rows(spark.read.parquet(half_swapped.path), "event_id")
        == EXPECTED_MERGED_IDS
    )


def test_interrupted_write_is_committed_only_once(spark, half_swapped):
    for event_id in ("first", "second"):
        half_swapped.append(bronze_rows(spark, event(event_id, at(1))))
    expected = EXPECTED_MERGED_IDS + bag(("first",), ("second",))
    assert collect_rows(half_swapped.read(), "event_id") == expected
    assert collect_rows(spark.read.parquet(half_swapped.path), "event_id") == expected


def test_interrupted_write_with_only_null_dates_is_recovered(spark, table):
    write_staging_files(table, event("undated", None))
    table.replace(bronze_rows(spark))
    assert ("undated", None) in collect_rows(
        spark.read.parquet(table.path), "event_id", "event_date"
    )


def test_staged_write_without_success_marker_is_ignored(spark, table):
    (write_staging_files(table, event("partial", at(1))) / "_SUCCESS").unlink()
    merge_by_date(table, bronze_rows(spark, *BATCH))
    assert collect_rows(table.read(), "event_id") == EXPECTED_MERGED_IDS


def test_next_upsert_recovers_user_table(spark, tmp_path):
    users_df = make_df(spark, [("u", "FR", march(1))], USER_SCHEMA)
    UserTable(spark, str(tmp_path / "users" / ".spark-staging-killed")).create(users_df)
    table = UserTable(spark, str(tmp_path / "users"))
    with pytest.raises(RuntimeError, match="unfinished"):
        table.read()
    table.upsert(make_df(spark, [("v", "DE", None, at(2), 1)], USER_UPDATE_SCHEMA))
    assert collect_rows(table.read(), "user_id", "country") == bag(
        ("u", "FR"), ("v", "DE")
    )


def test_temporary_data_removes_only_its_own_files_on_failure(spark):
    retained_df = materialise(spark.range(3), "kept")
    files_before = list_data_files(get_shared_folder(spark))
    with pytest.raises(InterruptedError), temporary_data(spark):
        run_concurrently(spark, lambda: materialise(spark.range(3), "passing"))
        assert list_data_files(get_shared_folder(spark)) > files_before
        raise InterruptedError
    assert list_data_files(get_shared_folder(spark)) == files_before
    assert retained_df.count() == 3
