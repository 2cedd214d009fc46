"""Streaming tests for late events, restarts and micro-batch replays. All input is synthetic."""

from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventstrata.jobs.lake import Lake
from eventstrata.operators.quarantine import get_quarantine_table
from eventstrata.runtime import get_shared_folder
from eventstrata.schemas import DELIVERED_EVENT_SCHEMA, USER_SCHEMA
from eventstrata.sources.events import parse_lines, stream_lines
from eventstrata.sources.table import DatedTable
from eventstrata.streaming import layers, monitors
from eventstrata.streaming.attribution import ClickAttribution
from eventstrata.streaming.lateness import LateEventRouter
from eventstrata.streaming.runner import StreamingJob, stream_deliveries
from eventstrata.streaming.sessions import SessionTracker
from tests.builders import (
    list_all_files,
    at,
    bag,
    bronze_rows,
    write_corrupt_parquet,
    list_data_files,
    event,
    make_df,
    march,
    collect_rows,
    write_lines,
)


class ReplayingFileStream:
    """File source harness that fails the job at the end of each micro-batch to force a replay."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark, self.inbox = spark, base_dir / "inbox"
        self.root = str(base_dir / "out")
        self.checkpoint = str(base_dir / "checkpoint")

    def put(self, *events: tuple, day: int = 1) -> None:
        events_df = make_df(
            self.spark, [(*row, march(day)) for row in events], DELIVERED_EVENT_SCHEMA
        )
        events_df.coalesce(1).write.mode("append").parquet(str(self.inbox))

    def stream(self, **options):
        return stream_deliveries(self.spark, str(self.inbox), **options)

    def events(self, build_job: Callable, *events: tuple, day: int = 1) -> None:
        self.put(*events, day=day)
        self._fail_and_resume(build_job(self.stream()))

    def lines(self, build_job: Callable, file_name: str, *lines: tuple | str) -> None:
        write_lines(self.inbox / file_name, *lines)
        self._fail_and_resume(
            build_job(parse_lines(stream_lines(self.spark, str(self.inbox))))
        )

    @staticmethod
    def _fail_and_resume(job: StreamingJob) -> None:
        def handle_and_fail(batch_df, batch_id):
            job.handle(batch_df, batch_id)
            raise InterruptedError("made-up stop")

        with pytest.raises(StreamingQueryException, match="made-up stop"):
            replace(job, handle=handle_and_fail).drain()
        job.drain()


@pytest.fixture
def feed(spark, tmp_path):
    return ReplayingFileStream(spark, tmp_path)


@pytest.fixture
def load_users(spark):
    return lambda: make_df(
        spark, [("u", "FR", march(1)), ("v", "DE", None)], USER_SCHEMA
    )


def test_ingest_deduplicates_on_raw_values_and_reads_each_file_once(spark, feed):
    lake = Lake(spark, feed.root)
    quarantine = get_quarantine_table(spark, f"{feed.root}/q")

    def build_job(records_df):
        return layers.ingest_stream(records_df, lake, quarantine, feed.checkpoint)

    first_batch = [
        event("a", at(1), None),
        event("b", at(1), kind="click"),
        event("moved", at(2)),
    ]
    feed.lines(build_job, "first.jsonl", *first_batch, "junk", "junk")
    write_lines(feed.inbox / "first.jsonl", event("only-if-read-again", at(1)))
    second_batch = [
        event("a", at(1), -1.0),
        event("b", at(1), kind="VIEW"),
        event("moved", at(3)),
    ]
    feed.lines(build_job, "second.jsonl", *second_batch)

    assert collect_rows(
        lake.bronze.read(), "event_id", "event_type", "value", "event_date"
    ) == bag(
        ("a", "VIEW", -1.0, march(1)),
        ("b", "CLICK", 1.0, march(1)),
        ("moved", "VIEW", 1.0, march(3)),
    )
    assert collect_rows(quarantine.read(), "corrupt_record", "file_name") == {
        ("junk", "first.jsonl"): 2
    }


@pytest.mark.parametrize("from_lines", [False, True])
def test_upserts_match_preexisting_events_and_prune_other_partitions(
    spark, feed, load_users, from_lines
):
    lake = Lake(spark, feed.root)
    quarantine = get_quarantine_table(spark, f"{feed.root}/q")
    lake.bronze.replace(
        bronze_rows(spark, event("moves", at(1)), event("stays", at(2)))
    )

    def ingest_event(row):
        if from_lines:
            records_df = parse_lines(
                stream_lines(spark, write_lines(feed.inbox / row[0], row))
            )
            layers.ingest_stream(records_df, lake, quarantine, feed.checkpoint).drain()
        else:
            feed.put(row)
            layers.gold_stream(feed.stream(), load_users, lake, feed.checkpoint).drain()

    ingest_event(event("new", at(3)))
    for day in (2, 3):
        write_corrupt_parquet(lake.bronze.folder(march(day)))
    ingest_event(event("moves", at(4)))
    assert lake.bronze.dates() == {march(2), march(3), march(4)}


def test_micro_batch_cleans_up_temporary_tables(spark, feed, load_users):
    lake = Lake(spark, feed.root)
    files_before = list_all_files(get_shared_folder(spark))

    def build_job(events_df):
        return layers.gold_stream(events_df, load_users, lake, feed.checkpoint)

    feed.events(build_job, event("a", at(2)))
    assert lake.gold().count() == 1
    assert list_all_files(get_shared_folder(spark)) <= files_before


def test_version_log_is_append_only_and_deduplicates_versions(spark, feed, load_users):
    silver = Lake(spark, feed.root).silver

    def build_job(events_df):
        return layers.version_log_stream(events_df, load_users, silver, feed.checkpoint)

    feed.events(
        build_job,
        event(None, at(1), None),
        event(None, at(1), None),
        event("undated", None),
    )
    files_before = list_data_files(silver.path)
    feed.events(build_job, event(None, at(1), None), event(None, at(1), 0.0))
    assert collect_rows(silver.read(), "event_id", "value", "country") == {
        (None, 0.0, "FR"): 2
    }
    assert files_before < list_data_files(silver.path)


def test_gold_drops_stale_partition_after_failure_following_bronze_write(
    spark, feed, load_users, monkeypatch
):
    lake = Lake(spark, feed.root)

    def build_job(events_df):
        return layers.gold_stream(events_df, load_users, lake, feed.checkpoint)

    def inject_failure(*_):
        raise InterruptedError("made-up stop")

    feed.events(build_job, event("a", at(2), kind="purchase"), event("b", at(5)))
    unaffected_files = list_data_files(lake.country_daily.folder(march(5)))
    feed.put(event("a", at(3), user="v"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Lake, "publish_figures", inject_failure)
        build_job(feed.stream()).drain()
    build_job(feed.stream()).drain()

    assert collect_rows(lake.gold()) == bag(
        (march(3), "DE", 1, 1.0, 0, 1, None), (march(5), "FR", 1, 1.0, 0, 1, None)
    )
    assert list_data_files(lake.country_daily.folder(march(5))) == unaffected_files
    for table in (lake.bronze, lake.country_daily, lake.days_to_purchase):
        assert march(2) not in table.dates()


def test_quality_alert_fires_only_above_three_percent_error_rate(spark, feed):
    quality_log = monitors.get_quality_log(spark, feed.root)
    columns = ("records", "malformed", "bad_timestamp", "bad_value", "alert")

    def build_job(records_df):
        return monitors.quality_stream(records_df, quality_log, feed.checkpoint)

    invalid_lines = ["junk", event("a", "soon", "free"), event("a", None, "free")]
    feed.lines(
        build_job,
        "batch_date=2026-03-01/first.jsonl",
        *invalid_lines,
        *(97 * ["{}"]),
        "",
    )
    assert collect_rows(quality_log.read_latest(), *columns) == bag(
        (100, 1, 1, 1, False)
    )
    feed.lines(build_job, "batch_date=2026-03-01/second.jsonl", "junk")
    assert collect_rows(quality_log.read_latest(), *columns) == bag(
        (101, 2, 1, 1, True)
    )


def test_traffic_windows_include_events_arriving_weeks_late(spark, feed):
    table = monitors.get_traffic_table(spark, feed.root)

    def build_job(events_df):
        return monitors.traffic_stream(events_df, table, feed.checkpoint)

    feed.events(
        build_job, event("a", at(2, "00:15")), event("b", at(28)), event("c", None)
    )
    assert table.read().count() == 8
    feed.events(build_job, event("d", at(2, "00:14:59"), None, kind="view"))
    assert collect_rows(
        table.read({march(1), march(2)}), "window_start", "row_count"
    ) == bag(
        (at(1, "23:15"), 1),
        (at(1, "23:30"), 2),
        (at(1, "23:45"), 2),
        (at(2, "00:00"), 2),
        (at(2, "00:15"), 1),
    )


# Three daily deliveries split into (day, events) micro-batches, and their expected routing metrics.
MICRO_BATCHES = [
    (1, [event("ahead", at(10))]),
    (1, [event("same-delivery", at(1)), event("undated", None)]),
    (2, [event("at-cutoff", at(8)), event("late", at(8, "11:59:59.999999"))]),
    (3, [event("still-late", at(7))]),
]
EXPECTED_ROUTING_METRICS = bag(
    (march(1), None, 2, 0, 1), (march(2), at(8), 1, 1, 0), (march(3), at(8), 0, 1, 0)
)


def test_lateness_cutoff_persists_across_restarts(spark, feed, configure):
    # This zone has a DST transition between the cutoff and the latest event.
    configure("spark.sql.session.timeZone", "America/Anchorage")
    for day, events in MICRO_BATCHES:
        feed.events(LateEventRouter(spark, feed.root).job, *events, day=day)
    router = LateEventRouter(spark, feed.root)
    assert collect_rows(router.summary()) == EXPECTED_ROUTING_METRICS
    side_output_ids = collect_rows(router.side.read_all(), "event_id")
    assert side_output_ids == bag(("undated",), ("late",), ("still-late",))


@pytest.mark.parametrize("files_at_once", [1, 4])
def test_lateness_cutoff_is_independent_of_max_files_per_trigger(
    spark, feed, files_at_once
):
    for day, events in MICRO_BATCHES:
        feed.put(*events, day=day)
    router = LateEventRouter(spark, feed.root)
    router.job(feed.stream(maxFilesPerTrigger=files_at_once)).drain()
    assert collect_rows(router.summary()) == EXPECTED_ROUTING_METRICS


def test_late_event_merges_two_sessions_across_midnight(spark, feed):
    tracker = SessionTracker(spark, feed.root)
    columns = ("session_start", "session_end", "event_count", "purchases")
    feed.events(tracker.job, event("a", at(1, "23:20")), event("b", at(2, "00:20")))
    assert tracker.sessions().count() == 2
    feed.events(tracker.job, *(2 * [event("c", at(1, "23:50"), kind="purchase")]))
    assert collect_rows(tracker.sessions(), *columns) == bag(
        (at(1, "23:20"), at(2, "00:20"), 4, 2)
    )


def test_session_table_is_rewritten_only_on_log_compaction(spark, feed):
    tracker = SessionTracker(spark, feed.root, fold_every=2)
    current_files = set()
    for batch_id in range(5):
        for _ in range(2):
            tracker.absorb(
                bronze_rows(spark, event("a", at(1, f"12:{batch_id}0"))), batch_id
            )
        assert collect_rows(tracker.sessions(), "event_count") == bag((batch_id + 1,))
        previous_files = current_files
        current_files = list_data_files(tracker.table.path)
        assert (current_files != previous_files) == (batch_id % 2 == 1)


def test_sessions_are_not_double_counted_after_partial_write(spark, feed, monkeypatch):
    tracker = SessionTracker(spark, feed.root, fold_every=1)
    original_replace = DatedTable.replace

    def replace_one_partition_and_fail(table, df):
        original_replace(table, df.filter(df.event_date == march(1)))
        raise InterruptedError("made-up stop")

    feed.put(event("a", at(1)), event("b", at(2)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(DatedTable, "replace", replace_one_partition_and_fail)
        tracker.job(feed.stream()).drain()
    tracker.job(feed.stream()).drain()
    counts = collect_rows(tracker.sessions(), "session_start", "event_count")
    assert counts == bag((at(1), 1), (at(2), 1))


def test_attributes_purchase_to_late_arriving_click_across_midnight(spark, feed):
    attribution = ClickAttribution(spark, feed.root)
    purchases = [
        event("in-time", at(2, "00:10"), kind="purchase"),
        event("too-late", at(2, "00:10:00.000001"), kind="purchase"),
    ]
    feed.events(attribution.job, *purchases, *purchases)
    assert collect_rows(attribution.credits(), "click_id") == {(None,): 2}
    feed.events(
        attribution.job,
        *(event(event_id, at(1, "23:40"), kind="click") for event_id in "ab"),
    )
    assert collect_rows(attribution.credits(), "purchase_id", "click_id") == bag(
        ("in-time", "b"), ("too-late", None)
    )


def test_only_changed_attributions_are_written(spark, feed):
    attribution = ClickAttribution(spark, feed.root)
    purchases = (
        event(user_id, at(2), user=user_id, kind="purchase") for user_id in "uvw"
    )
    attribution.absorb(bronze_rows(spark, *purchases))
    attribution.absorb(bronze_rows(spark, event("click", at(2), kind="click")))
    written_df = spark.read.parquet(f"{feed.root}/credits")
    assert collect_rows(written_df, "user_id") == {("u",): 2, ("v",): 1, ("w",): 1}
