"""Queries that run a streaming job on the input data and return its final stored output.

The input is written to a landing directory in several batches, in `batch_date` order. The job
stops after each batch and resumes from its checkpoint for the next.
"""

import math
from collections.abc import Callable, Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventstrata.plans import sql_terms as sql
from eventstrata.plans.inputs import Inputs, create_lake, create_quarantine
from eventstrata.runtime import new_workspace_path
from eventstrata.sources.events import parse_lines, stream_lines
from eventstrata.sources.landing import land_event_lines
from eventstrata.streaming import layers, monitors
from eventstrata.streaming.attribution import ClickAttribution
from eventstrata.streaming.lateness import LateEventRouter
from eventstrata.streaming.runner import StreamingJob, stream_deliveries
from eventstrata.streaming.sessions import SessionTracker

WAVES = 3

JobFactory = Callable[[DataFrame], StreamingJob]


def _split_into_batches(df: DataFrame) -> Iterator[DataFrame]:
    dates = sorted(
        row.batch_date for row in df.select("batch_date").distinct().collect()
    )
    for batch_dates in batched(dates, math.ceil(len(dates) / WAVES) or 1):
        yield df.filter(col("batch_date").between(batch_dates[0], batch_dates[-1]))


def _run_record_stream(inputs: Inputs, job_factory: JobFactory) -> None:
    landing_dir = new_workspace_path(inputs.spark, "inbox")
    for batch in _split_into_batches(inputs.event_lines()):
        land_event_lines(batch, landing_dir)
        job_factory(
            parse_lines(stream_lines(inputs.spark, landing_dir, delivery_folders=True))
        ).drain()


def _run_event_stream(inputs: Inputs, job_factory: JobFactory) -> None:
    landing_dir = new_workspace_path(inputs.spark, "inbox")
    for batch in _split_into_batches(inputs.raw_events()):
        batch.write.mode("append").parquet(landing_dir)
        job_factory(stream_deliveries(inputs.spark, landing_dir)).drain()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after streaming the event files; the result matches a single batch run."""
    lake = create_lake(spark)
    quarantine = create_quarantine(spark)
    checkpoint = new_workspace_path(spark, "checkpoint")
    _run_record_stream(
        Inputs(spark, data_dir),
        lambda records: layers.ingest_stream(records, lake, quarantine, checkpoint),
    )
    return lake.bronze.read()


STREAM_BRONZE_INGEST_SQL = f"SELECT * FROM {sql.ingest_lines()}"


def stream_silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the append-only log with one enriched row per distinct event version."""
    inputs = Inputs(spark, data_dir)
    silver = create_lake(spark).silver
    checkpoint = new_workspace_path(spark, "checkpoint")
    _run_event_stream(
        inputs,
        lambda events: layers.version_log_stream(
            events, inputs.users, silver, checkpoint
        ),
    )
    return silver.read()


_DISTINCT_VERSIONS = f"""(
    SELECT * REPLACE (upper(event_type) AS event_type, coalesce(value, 0) AS value),
           {sql.UTC_DATE} AS event_date
    FROM (SELECT DISTINCT {sql.EVENT_COLUMNS} FROM raw_events))"""

STREAM_SILVER_ENRICH_SQL = (
    f"SELECT * FROM {sql.enrich_events(_DISTINCT_VERSIONS, sql.USERS)}"
)


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both gold tables, refreshed from a stream with late, duplicate or corrected events."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(spark)
    checkpoint = new_workspace_path(spark, "checkpoint")
    _run_event_stream(
        inputs,
        lambda events: layers.gold_stream(events, inputs.users, lake, checkpoint),
    )
    return lake.gold()


STREAM_GOLD_REFRESH_SQL = (
    f"SELECT * FROM {sql.join_gold_tables(sql.enrich_events(sql.BATCH, sql.USERS))}"
)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrupt records by batch date and reason, flagging dates that are over 3% corrupt."""
    quality_log = monitors.get_quality_log(spark, new_workspace_path(spark, "quality"))
    checkpoint = new_workspace_path(spark, "checkpoint")
    _run_record_stream(
        Inputs(spark, data_dir),
        lambda records: monitors.quality_stream(records, quality_log, checkpoint),
    )
    return quality_log.read_latest()


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT batch_date, count(*) AS records, count(*) FILTER (reason = 'malformed') AS malformed,
       count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (reason = 'bad_value') AS bad_value, count(reason) > 0.03 * count(*) AS alert
FROM {sql.records()} GROUP BY 1"""


def stream_sliding_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by event type over one-hour event-time windows sliding every 15 minutes."""
    table = monitors.get_traffic_table(spark, new_workspace_path(spark, "traffic"))
    checkpoint = new_workspace_path(spark, "checkpoint")
    _run_event_stream(
        Inputs(spark, data_dir),
        lambda events: monitors.traffic_stream(events, table, checkpoint),
    )
    return table.read().drop("event_date")


STREAM_SLIDING_TRAFFIC_SQL = """
SELECT to_timestamp((floor(epoch(event_ts) / 900) - quarters_back) * 900) AS window_start,
       upper(event_type) AS event_type, count(*) AS row_count,
       coalesce(sum(value), 0) AS total_value
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM raw_events WHERE event_ts IS NOT NULL)
GROUP BY 1, 2"""


def stream_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, late and null-timestamp rows per batch date, using a two-day watermark."""
    router = LateEventRouter(spark, new_workspace_path(spark, "routing"))
    _run_event_stream(Inputs(spark, data_dir), router.job)
    return router.summary()


STREAM_LATE_CUTOFF_SQL = """
SELECT batch_date, cutoff,
       count(event_ts) FILTER (cutoff IS NULL OR event_ts >= cutoff) AS accepted_rows,
       count(*) FILTER (event_ts < cutoff) AS late_rows, count(*) - count(event_ts) AS undated_rows
FROM (
    SELECT *, (SELECT max(event_ts) FROM raw_events e WHERE e.batch_date < r.batch_date)
              - INTERVAL 48 HOURS AS cutoff
    FROM raw_events r)
GROUP BY 1, 2"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user sessions from the stream, merging two sessions when a late event bridges them."""
    tracker = SessionTracker(spark, new_workspace_path(spark, "visits"))
    _run_event_stream(Inputs(spark, data_dir), tracker.job)
    column_mapping = {"event_count": "row_count", "purchases": "purchase_rows"}
    return tracker.sessions().withColumnsRenamed(column_mapping).drop("purchase_value")


STREAM_USER_SESSIONS_SQL = f"""
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS row_count,
       count(*) FILTER (upper(event_type) = 'PURCHASE') AS purchase_rows
FROM {sql.sessionize("raw_events")} GROUP BY user_id, session_number"""


def stream_purchase_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each streamed purchase to the user's last click in the preceding 30 minutes."""
    attribution = ClickAttribution(spark, new_workspace_path(spark, "attribution"))
    _run_event_stream(Inputs(spark, data_dir), attribution.job)
    return attribution.credits().drop("event_date")


STREAM_PURCHASE_LAST_CLICK_SQL = """
WITH touches AS (
    SELECT DISTINCT event_id, user_id, upper(event_type) AS kind, event_ts FROM raw_events
    WHERE event_ts IS NOT NULL AND event_id <> '' AND user_id <> '')
SELECT p.event_id AS purchase_id, p.user_id, p.event_ts AS purchase_ts,
       c.event_id AS click_id, c.event_ts AS click_ts
FROM (SELECT * FROM touches WHERE kind = 'PURCHASE') p
LEFT JOIN (SELECT * FROM touches WHERE kind = 'CLICK') c
  ON c.user_id = p.user_id AND c.event_ts BETWEEN p.event_ts - INTERVAL 30 MINUTES AND p.event_ts
QUALIFY row_number() OVER (PARTITION BY p.event_id, p.user_id, p.event_ts
                           ORDER BY c.event_ts DESC, c.event_id DESC) = 1"""
