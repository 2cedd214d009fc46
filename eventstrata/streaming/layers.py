"""Streaming jobs that incrementally update the bronze, silver and gold layers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when
from pyspark.sql.types import DateType

from eventstrata.jobs.lake import Lake
from eventstrata.jobs.medallion import ingest, route_records
from eventstrata.operators.dedup import get_latest_versions, normalise_events
from eventstrata.operators.enrich import enrich
from eventstrata.operators.gold import aggregate_daily_metrics_from_bronze
from eventstrata.operators.merge import Order, Upsert, find_new_rows
from eventstrata.operators.quarantine import quarantine_corrupt
from eventstrata.operators.skew import prepare_for_dimension_join
from eventstrata.schemas import ORIGINAL_VALUES_SCHEMA, EVENT_SCHEMA, build_schema
from eventstrata.sources.events import filter_valid_events
from eventstrata.sources.table import (
    DatedTable,
    Dates,
    create_dates_df,
    collect_distinct_dates,
)
from eventstrata.streaming.runner import BatchLog, StreamingJob
from eventstrata.streaming.whereabouts import split_rows_and_dates, with_date_history


def medallion_stream(
    records: DataFrame,
    load_users: Callable[[], DataFrame],
    lake: Lake,
    quarantine: DatedTable,
    checkpoint: str,
    time_zone: str = "UTC",
) -> StreamingJob:
    """Run the full batch pipeline on each micro-batch, so each input file is read only once."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        lake.promote(ingest(batch_df, lake, quarantine, time_zone).dates, load_users())

    return StreamingJob(records, process_batch, checkpoint)


def ingest_stream(
    records: DataFrame, lake: Lake, quarantine: DatedTable, checkpoint: str
) -> StreamingJob:
    """Upsert events into bronze, deduplicated across dates, and quarantine corrupt records."""

    def quarantine_records(corrupt_df: DataFrame) -> None:
        quarantine_corrupt(quarantine, lake.admission.admit_corrupt(corrupt_df))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_records, candidate_dates = split_rows_and_dates(lake.spark, batch_df)

        def upsert_events(events: DataFrame) -> Dates:
            upsert = _prepare_upsert(lake, events, candidate_dates)
            upsert.apply()
            return upsert.dates

        route_records(batch_records, upsert_events, quarantine_records)

    stream = with_date_history(
        records, filter_valid_events(records), lake.bronze, checkpoint
    )
    return StreamingJob(stream, process_batch, checkpoint, "update", large_state=True)


def version_log_stream(
    events: DataFrame,
    load_users: Callable[[], DataFrame],
    silver: DatedTable,
    checkpoint: str,
) -> StreamingJob:
    """Append each distinct version of an event to `silver` once, enriched with current users.

    Duplicates of a version share its date, so deduplication only scans that date partition,
    regardless of when the first copy arrived. `load_users` is called for each micro-batch.
    """
    version_log = silver.declaring(*ORIGINAL_VALUES_SCHEMA)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        versions = _normalise(
            batch_df.select(EVENT_SCHEMA.names).filter(isnotnull("event_ts"))
        )
        new_versions = find_new_rows(
            versions, version_log.read(collect_distinct_dates(versions))
        )
        users = load_users()
        version_log.append(
            enrich(prepare_for_dimension_join(new_versions, users), users)
        )

    return StreamingJob(events, process_batch, checkpoint)


def gold_stream(
    events: DataFrame, load_users: Callable[[], DataFrame], lake: Lake, checkpoint: str
) -> StreamingJob:
    """Upsert events into bronze and recompute the built-in gold metrics for the affected dates.

    A superseding version removes the previous one from its date partition. Affected dates are
    logged before bronze is modified, because a retried micro-batch could not derive them
    afterwards. This job does not write silver or its metrics; use `medallion_stream` for those.
    """
    affected_dates_log = BatchLog(
        lake.spark, f"{checkpoint}/dates", build_schema(event_date=DateType())
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert = _prepare_upsert(lake, *split_rows_and_dates(lake.spark, batch_df))
        dates = upsert.dates
        if affected_dates_log.has(batch_id):
            dates = dates | collect_distinct_dates(affected_dates_log.read(batch_id))
        else:
            affected_dates_log.write(batch_id, create_dates_df(lake.spark, dates))
        upsert.apply()
        lake.publish_figures(
            aggregate_daily_metrics_from_bronze(lake.bronze.read(dates), load_users()),
            dates,
        )

    raw_events = events.select(EVENT_SCHEMA.names)
    stream = with_date_history(raw_events, raw_events, lake.bronze, checkpoint)
    return StreamingJob(stream, process_batch, checkpoint, "update", large_state=True)


def _prepare_upsert(lake: Lake, events: DataFrame, candidate_dates: Dates) -> Upsert:
    batch_df = lake.admit(_normalise(get_latest_versions(events)))
    return Upsert(lake.bronze, batch_df, _original_version_order(), candidate_dates)


def _normalise(events: DataFrame) -> DataFrame:
    original_values = {
        "sent_type": col("event_type"),
        "value_was_missing": isnull("value"),
    }
    return normalise_events(events.withColumns(original_values))


def _original_version_order() -> Order:
    """Order versions by their raw values, using stored values for rows written by a batch job."""
    original_value = when(~col("value_was_missing").eqNullSafe(True), col("value"))
    return ["event_ts", original_value, "user_id", coalesce("sent_type", "event_type")]
