"""Tests for the batch and repair jobs. All input lines, including malformed ones, are synthetic."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import MapType, StringType

from eventstrata.jobs import lake as lake_module
from eventstrata.jobs.consistency import repair_layers
from eventstrata.jobs.lake import Lake
from eventstrata.jobs.medallion import IngestReport, CorruptThresholdError, run
from eventstrata.jobs.reconcile import reconcile
from eventstrata.jobs.removal import erase_users, expire, remove_stale_duplicates
from eventstrata.jobs.repair import backfill, reenrich, replay_quarantine
from eventstrata.jobs.user_table import UserTable
from eventstrata.operators.compaction import compact
from eventstrata.operators.quarantine import quarantine_corrupt, get_quarantine_table
from eventstrata.runtime import get_shared_folder
from eventstrata.schemas import (
    EVENT_SCHEMA,
    REPLAYED_FIELD,
    USER_SCHEMA,
    USER_UPDATE_SCHEMA,
    build_schema,
)
from eventstrata.sources.events import EventFormat, read_events
from eventstrata.sources.inference import infer_event_schema
from eventstrata.sources.table import DatedTable
from tests.builders import (
    list_all_files,
    at,
    bag,
    bronze_rows,
    list_data_files,
    event,
    make_df,
    march,
    get_physical_plan,
    collect_rows,
    write_lines,
)


@dataclass
class PipelineEnv:
    """Input and output locations for a pipeline under test."""

    spark: SparkSession
    folder: Path

    def __post_init__(self) -> None:
        self.lake = Lake(self.spark, str(self.folder / "lake"))
        self.quarantine = get_quarantine_table(
            self.spark, str(self.folder / "quarantine")
        )
        self.users = write_lines(
            self.folder / "users" / "users.csv",
            "user_id,country,signup_date",
            "u,FR,2026-03-01",
        )

    def run(self, batch_name: str, *lines: tuple | str, **options) -> IngestReport:
        events_path = write_lines(
            self.folder / batch_name / f"{batch_name}.jsonl", *lines
        )
        return run(
            self.spark,
            events_path,
            self.users,
            self.lake.root,
            self.quarantine.path,
            **options,
        )

    def files_of(self, day: int) -> set[Path]:
        return {
            path
            for path in list_data_files(self.lake.root)
            if str(march(day)) in path.parent.name
        }


@pytest.fixture
def site(spark, tmp_path):
    return PipelineEnv(spark, tmp_path)


def purchase(event_id, event_ts, **fields):
    return event(event_id, event_ts, kind="PURCHASE", **fields)


def make_event_line(event_id, day, **extra_fields):
    return json.dumps(
        {"event_id": event_id, "event_ts": str(march(day)), **extra_fields}
    )


def test_valid_input_does_not_create_quarantine(site):
    assert site.run("first", event("a", at(2))).verdict == "all_good"
    assert not Path(site.quarantine.path).exists()


def test_runs_without_valid_records_leave_layers_unchanged(site, caplog):
    site.run("first", purchase("a", at(2)))
    files_before = list_data_files(site.lake.root)
    assert site.run("nothing").verdict == "empty"
    assert site.run("junk", "junk", "junk").verdict == "all_bad"
    assert list_data_files(site.lake.root) == files_before
    assert collect_rows(site.quarantine.read(), "corrupt_record") == {("junk",): 2}
    assert "2 of 2 records corrupt" in caplog.text


def test_quarantine_appends_idempotently(site):
    for batch_name in ("first", "second", "first"):
        site.run(batch_name, f"junk of the {batch_name}", "shared junk")
    assert collect_rows(site.quarantine.read(), "corrupt_record") == {
        ("junk of the first",): 1,
        ("junk of the second",): 1,
        ("shared junk",): 2,
    }


def test_late_data_fully_recomputes_affected_partitions(site):
    site.run("first", purchase("a", at(2)), purchase("b", at(3)), event("c", at(3)))
    unaffected_files = site.files_of(2)
    site.run("second", event("b", at(3, "13:00"), 5.0))
    assert len(unaffected_files) == 4
    assert site.files_of(2) == unaffected_files
    assert collect_rows(site.lake.gold()) == bag(
        (march(2), "FR", 1, 1.0, 1, 1, 1.0), (march(3), "FR", 2, 6.0, 0, 1, None)
    )


def test_silver_retains_events_expired_from_bronze(spark, site):
    site.run("first", event("a", at(2)))
    site.lake.bronze.replace(bronze_rows(spark), {march(2)})
    site.run("second", event("b", at(2)))
    assert collect_rows(site.lake.silver.read(), "event_id") == bag(("a",), ("b",))


def test_rejected_batch_is_not_written_or_published_by_other_runs(site):
    lines = (purchase("a", at(2)), "junk")
    with pytest.raises(CorruptThresholdError, match="1 of 2") as exc_info:
        site.run("first", *lines, max_corrupt_share=0.49)
    assert exc_info.value.report == IngestReport(2, 1, set())
    assert list_data_files(site.lake.root) == set()
    site.run("second", event("b", at(2)))
    assert collect_rows(site.lake.silver.read(), "event_id") == bag(("b",))

    site.run("first", *lines, max_corrupt_share=0.5)
    assert collect_rows(site.lake.gold()) == bag((march(2), "FR", 2, 2.0, 1, 1, 1.0))
    assert site.quarantine.read().count() == 1


def test_next_run_publishes_bronze_rows_from_interrupted_runs(site):
    def interrupt(_):
        raise InterruptedError("made-up stop")

    for day in (2, 4):
        with pytest.raises(InterruptedError):
            site.run(
                f"stopped-{day}", event(f"a{day}", at(day)), after_bronze=interrupt
            )
        assert march(day) not in site.lake.silver.dates()
        site.run(f"other-{day}", event(f"b{day}", at(day + 1)))
        assert site.lake.country_daily.dates() == set(map(march, range(2, day + 2)))


def test_runs_clean_up_temp_files_and_skip_silver_id_comparison(
    spark, site, monkeypatch
):
    monkeypatch.setattr(lake_module, "supersedes", None)
    files_before = list_all_files(get_shared_folder(spark))
    for batch_name in ("first", "second"):
        site.run(batch_name, event(batch_name, at(2)), "junk")
    assert list_all_files(get_shared_folder(spark)) <= files_before


def test_quarantine_ignores_mtime_change_without_broadcasting_raw_lines(
    spark, site, monkeypatch
):
    path = site.folder / "inbox" / "a.jsonl"
    input_dir = write_lines(path, "junk")
    appended_dfs = []
    quarantine_corrupt(site.quarantine, read_events(spark, input_dir))
    os.utime(path, (0, path.stat().st_mtime - 2 * 86_400))
    monkeypatch.setattr(DatedTable, "append", lambda _, rows: appended_dfs.append(rows))
    quarantine_corrupt(site.quarantine, read_events(spark, input_dir))
    assert appended_dfs[0].isEmpty()
    broadcast_input = (
        get_physical_plan(appended_dfs[0])
        .partition("BroadcastExchange")[2]
        .splitlines()[1]
    )
    assert "_line" in broadcast_input and "corrupt_record" not in broadcast_input


@pytest.mark.parametrize(
    ("zone", "year_kept"), [("America/New_York", 9999), ("Europe/Berlin", 1)]
)
def test_boundary_timestamps_do_not_break_jobs(spark, site, zone, year_kept):
    boundary_events = [
        event("first", "0001-01-01T00:00:00Z"),
        event("last", "9999-12-31T23:59:59Z"),
    ]
    site.run("first", *boundary_events, form=EventFormat(zone=zone))
    site.run("second", event("a", at(2)), form=EventFormat(zone=zone))
    compact(site.lake.bronze)
    backfill(site.lake, make_df(spark, [], USER_SCHEMA), march(2), march(2))
    assert {day.year for day in site.lake.country_daily.dates()} == {year_kept, 2026}
    assert collect_rows(site.quarantine.read(), "reason") == bag(("bad_timestamp",))


def test_values_with_conflicting_type_are_stored_in_text_column(spark, site):
    for name, day, items in (
        ("a", 2, 3.5),
        ("b", 2, "three"),
        ("c", 3, [3]),
        ("d", 3, 3),
    ):
        line = make_event_line(name, day, items=items, more={name: 1})
        schema = infer_event_schema(
            spark, write_lines(site.folder / name / f"{name}.jsonl", line)
        )
        site.run(name, line, form=EventFormat(schema))
    site.run("both days", event("e", at(2)), event("f", at(3)))
    compact(site.lake.bronze, max_rows=2)
    backfill(site.lake, make_df(spark, [], USER_SCHEMA), march(2), march(3))
    assert collect_rows(
        site.lake.silver.read_evolved(), "items", "items_text", "more.d"
    ) == bag(
        (3.5, None, None),
        (None, "three", None),
        (None, "[3]", None),
        (3.0, None, 1),
        *2 * [(None, None, None)],
    )


def test_late_merge_preserves_map_column_in_silver(site):
    event_format = EventFormat(
        build_schema(*EVENT_SCHEMA, props=MapType(StringType(), StringType()))
    )
    site.run(
        "first",
        *(make_event_line("a", 2, props={"k": v}) for v in "yx"),
        form=event_format,
    )
    site.run("second", make_event_line("b", 2, props={"k": 1}), form=event_format)
    silver_df = site.lake.silver.read_evolved()
    assert collect_rows(silver_df, "event_id", "props.k") == bag(("a", "y"), ("b", "1"))


def test_erasure_persists_across_reruns_and_replays(spark, site):
    lines = (
        event("a", at(2), user="u-1"),
        event("b", at(2), user="u-12"),
        event("quoted", at(2), "2", user="u-1"),
        r'[{"user_id": "u\u002d1"}, {"user_id": "u-12", "value": "free"}]',
        '{"event_id": "cut", "user_id": "u-1", "event_',
        '{"event_id": "cut", "user_id": "u-12", "event_',
    )
    site.run("first", *lines)
    erase_users(
        site.lake, site.quarantine, make_df(spark, [("u-1",)], "user_id string")
    )
    assert collect_rows(site.quarantine.read(), "corrupt_record") == bag(lines[-1:])
    site.run("first", *lines)
    assert replay_quarantine(site.quarantine, site.lake) == set()
    assert collect_rows(site.quarantine.read(), "corrupt_record") == bag(lines[-1:])
    for layer in (site.lake.bronze, site.lake.silver):
        assert collect_rows(layer.read(), "user_id") == bag(("u-12",))


def test_expired_gold_is_unchanged_by_late_events_backfills_and_repairs(spark, site):
    site.run("first", purchase("a", at(2)), event("b", at(3)), event("undated", None))
    retained_files = site.files_of(3)
    users_df = make_df(spark, [("u", "FR", march(1))], USER_SCHEMA)
    assert expire(site.lake, march(3)) == {march(2)}
    assert expire(site.lake, march(3)) == expire(site.lake, march(1)) == set()
    assert site.files_of(3) == retained_files

    expired_date_files = site.files_of(2)
    for _ in range(2):
        site.run("second", event("late", at(2)), event("c", at(3)))
    backfill(site.lake, users_df, march(1), march(3))
    assert repair_layers(site.lake, users_df).isEmpty()
    assert site.files_of(2) == expired_date_files | list_data_files(
        site.lake.admission.refused.path
    )
    assert collect_rows(site.lake.admission.refused.read(), "event_id") == bag(
        ("late",)
    )
    on_disk_df = spark.read.parquet(site.lake.bronze.path)
    assert collect_rows(on_disk_df, "event_id") == bag(("b",), ("c",), ("undated",))
    assert collect_rows(site.lake.gold(), "total_events") == bag((1,), (2,))


def test_repair_overwrites_only_inconsistent_partitions(spark, site):
    site.run("first", purchase("a", at(2)), purchase("b", at(3)), event("c", at(4)))
    site.lake.bronze.replace(
        bronze_rows(spark, purchase("b", at(3), value=1.0005)), {march(4)}
    )
    users_df = make_df(spark, [("u", "FR", march(1))], USER_SCHEMA)
    consistent_files = site.files_of(2) | list_data_files(
        site.lake.country_daily.folder(march(3))
    )
    assert collect_rows(repair_layers(site.lake, users_df)) == bag(
        ("silver", march(3), 0, 0, 1, 1),
        ("silver", march(4), 0, 1, 0, 0),
        ("gold_activity", march(4), 0, 1, 0, 0),
    )
    assert consistent_files <= list_data_files(site.lake.root)
    assert repair_layers(site.lake, users_df).isEmpty()


def test_run_fails_on_unreadable_users_file(site):
    (Path(site.users) / "more.csv.gz").write_bytes(b"made-up bytes that are no gzip")
    with pytest.raises(Py4JJavaError, match="more.csv.gz"):
        site.run("first", event("a", at(2)))
    assert site.lake.silver.dates() == set()


def test_run_uses_reporting_time_zone(site):
    site.run("first", event("a", at(2, "23:50")), form=EventFormat(zone="Asia/Jakarta"))
    assert site.lake.country_daily.dates() == {march(3)}


def test_extra_event_and_user_fields_propagate_to_silver(spark, site):
    line = (
        '{"event_id": "a", "user_id": "u", "event_ts": "2026-03-02", "channel": "mail"}'
    )
    schema = infer_event_schema(
        spark, write_lines(site.folder / "first" / "first.jsonl", line)
    )
    write_lines(
        Path(site.users) / "users.csv", "plan,user_id,country,signup_date", "gold,u,FR,"
    )
    site.run("first", line, form=EventFormat(schema), users_schema=None)
    silver_df = site.lake.silver.read_evolved()
    assert collect_rows(silver_df, "country", "channel", "plan") == bag(
        ("FR", "mail", "gold")
    )


def test_backfill_rewrites_only_requested_dates(spark, site):
    site.run("first", *(purchase(f"e{day}", at(day)) for day in (2, 3, 4, 5)))
    unaffected_files = site.files_of(2) | site.files_of(5)
    backfill(
        site.lake, make_df(spark, [("u", "DE", None)], USER_SCHEMA), march(3), march(4)
    )
    assert site.files_of(2) | site.files_of(5) == unaffected_files
    assert collect_rows(
        site.lake.gold(), "event_date", "country", "avg_days_to_purchase"
    ) == bag(
        (march(2), "FR", 1.0),
        (march(3), "DE", None),
        (march(4), "DE", None),
        (march(5), "FR", 4.0),
    )


def test_backfill_rejects_reversed_date_range(spark, site):
    with pytest.raises(ValueError, match="before the first"):
        backfill(site.lake, make_df(spark, [], USER_SCHEMA), march(4), march(3))


def test_reenrich_rewrites_only_changed_partitions(spark, site):
    site.run(
        "first", event("a", at(2)), event("b", at(3)), event("c", at(3), user="late")
    )
    users_df = make_df(
        spark, [("u", "FR", march(1)), ("late", "DE", march(3))], USER_SCHEMA
    )
    unaffected_files = site.files_of(2)
    changes_df = reenrich(site.lake.silver, users_df)
    assert collect_rows(changes_df) == bag(
        ("c", at(3), "late", "UNKNOWN", "DE", None, 0, march(3))
    )
    assert site.files_of(2) == unaffected_files
    assert collect_rows(
        site.lake.silver.read(), "event_id", "country", "days_since_signup"
    ) == bag(("a", "FR", 1), ("b", "FR", 2), ("c", "DE", 0))
    assert reenrich(site.lake.silver, users_df).isEmpty()


def test_replay_repairs_quoted_amounts_only(site):
    array_line = '[{"event_id": "array", "value": "1"}]'
    site.run(
        "first",
        event("a", at(2)),
        event("b", at(3), "2.5"),
        event("word", at(3), "free"),
        event("timeless", "soon", "1"),
        array_line,
    )
    unaffected_files = site.files_of(2)
    bronze = site.lake.bronze.declaring(REPLAYED_FIELD)
    for _ in range(2):
        assert replay_quarantine(site.quarantine, site.lake) == {march(3)}
        assert collect_rows(bronze.read(), "event_id", "value", "replayed") == bag(
            ("a", 1.0, None), ("b", 2.5, True)
        )
    assert site.files_of(2) == unaffected_files
    assert site.quarantine.read().count() == 4


def test_stale_duplicate_removal_keeps_latest_version_and_null_ids(site):
    site.run(
        "first", purchase("moved", at(2)), event(None, at(3)), event("timed", None)
    )
    site.run("second", event("moved", at(4)), event(None, at(4)), event("timed", at(4)))
    unaffected_files = site.files_of(3) | site.files_of(4)
    assert remove_stale_duplicates(site.lake) == {march(2), None}
    assert site.files_of(3) | site.files_of(4) == unaffected_files
    for layer in (site.lake.bronze, site.lake.silver):
        assert collect_rows(layer.read(), "event_id", "event_date") == bag(
            (None, march(3)), (None, march(4)), ("moved", march(4)), ("timed", march(4))
        )
    assert collect_rows(site.lake.gold(), "event_date", "total_events") == bag(
        (march(3), 0), (march(4), 2)
    )
    assert remove_stale_duplicates(site.lake) == set()


@pytest.mark.parametrize("stopped_at", ["country_daily", "silver", "bronze"])
def test_interrupted_erasure_completes_on_retry(spark, site, monkeypatch, stopped_at):
    original_replace = DatedTable.replace

    def replace_or_interrupt(table, *args, **kwargs):
        if table == getattr(site.lake, stopped_at):
            raise InterruptedError("made-up stop")
        original_replace(table, *args, **kwargs)

    other_events = [event("other", at(2), user="v"), event("nobody", at(2), user=None)]
    site.run(
        "first",
        purchase("a", at(2)),
        event("b", None),
        event("c", at(3), "2"),
        *other_events,
        "x",
    )
    users_to_erase_df = make_df(spark, [("u",), ("u",), (None,)], "user_id string")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatedTable, "replace", replace_or_interrupt)
        erase_users(site.lake, site.quarantine, users_to_erase_df)
    erase_users(site.lake, site.quarantine, users_to_erase_df)

    for layer in (site.lake.bronze, site.lake.silver):
        assert collect_rows(layer.read(), "event_id") == bag(("other",), ("nobody",))
    assert collect_rows(site.lake.gold()) == bag(
        (march(2), "UNKNOWN", 2, 2.0, 0, 1, None)
    )
    assert collect_rows(site.quarantine.read(), "corrupt_record") == bag(("x",))


def test_reconciliation_reports_missing_row(spark, site):
    site.run("first", event("a", at(2)), event("a", at(2)), event("b", at(2)))
    site.lake.bronze.replace(site.lake.bronze.read().filter("event_id = 'a'"))
    records = read_events(spark, str(site.folder / "first"))
    report_df = reconcile(records, site.lake, site.quarantine)
    assert collect_rows(report_df) == bag((march(2), 3, 0, 1, 1, 2, 2))


@pytest.mark.parametrize(
    "statement",
    [
        "SELEC 1",
        "SELECT event_date, nonsense FROM {silver}",
        "SELECT count(*) FROM {silver}",
        "SELECT event_date, CAST(raise_error(event_id) AS INT) AS n FROM {silver}",
        "CREATE TEMPORARY VIEW left_behind AS SELECT 1",
    ],
)
def test_invalid_metric_writes_nothing(spark, site, statement):
    with pytest.raises((PySparkException, ValueError)):
        site.lake.publish_metric(
            "faulty", statement, bronze_rows(spark, event("a", at(2)))
        )
    assert list_data_files(site.lake.root) == set()
    assert not spark.catalog.tableExists("left_behind")


@pytest.mark.parametrize(
    "metrics",
    [
        {"fine": "SELECT event_date, nonsense FROM {silver}"},
        {"country_daily": "SELECT event_date, value FROM {silver}"},
        {"../bronze": "SELECT event_date, value FROM {silver}"},
    ],
)
def test_invalid_metric_fails_run_before_any_write(site, metrics):
    with pytest.raises((PySparkException, ValueError)):
        site.run("first", event("a", at(2)), "junk", metrics=metrics)
    assert list_data_files(site.folder) == set()


def test_user_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    table = UserTable(spark, str(tmp_path / "users"))
    table.create(
        make_df(
            spark, [("kept", "FR", march(1)), ("moved", "FR", march(1))], USER_SCHEMA
        )
    )
    newer_updates = [
        ("moved", "", "soon", at(5), 1),
        ("new", "DE", "2026-03-04", at(5), 2),
    ]
    older_updates = [
        ("moved", "BR", "2026-03-01", at(4), 3),
        ("new", "BR", None, at(4), 4),
    ]
    for updates in (newer_updates, older_updates, newer_updates):
        table.upsert(
            make_df(spark, [*updates, ("", "XX", None, at(6), 5)], USER_UPDATE_SCHEMA)
        )
        assert collect_rows(table.read(), *USER_SCHEMA.names, "action") == bag(
            ("kept", "FR", march(1), "kept"),
            ("moved", None, None, "updated"),
            ("new", "DE", march(4), "inserted"),
        )
