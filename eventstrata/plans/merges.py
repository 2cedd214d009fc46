"""Queries that merge late-arriving batches into existing tables, or preview their impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.operators.dedup import get_latest_versions, normalise_events
from eventstrata.operators.enrich import enrich
from eventstrata.operators.gold import aggregate_daily_metrics_from_bronze
from eventstrata.operators.impact import (
    build_change_log,
    estimate_merge_size,
    preview_restatement,
    build_revision_history,
)
from eventstrata.operators.merge import merge_by_date, merge_by_key
from eventstrata.operators.skew import prepare_for_dimension_join
from eventstrata.plans import sql_terms as sql
from eventstrata.plans.inputs import Inputs, create_lake
from eventstrata.plans.layers import EVENT_MIX_METRIC
from eventstrata.runtime import run_concurrently
from eventstrata.sources.table import DatedTable


def _create_bronze_table(inputs: Inputs) -> DatedTable:
    bronze = create_lake(inputs.spark).bronze
    bronze.replace(inputs.history())
    return bronze


def bronze_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after merging the batch into only the affected date partitions."""
    inputs = Inputs(spark, data_dir)
    bronze = _create_bronze_table(inputs)
    merge_by_date(bronze, inputs.batch())
    return bronze.read()


_MERGED_BRONZE = sql.merge_batch(sql.HISTORY, sql.BATCH)

BRONZE_LATE_MERGE_SQL = f"SELECT * FROM {_MERGED_BRONZE}"


def bronze_merge_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into bronze by ID across all partitions, so date changes leave no stale duplicates."""
    inputs = Inputs(spark, data_dir)
    bronze = _create_bronze_table(inputs)
    merge_by_key(bronze, inputs.batch())
    return bronze.read()


BRONZE_MERGE_BY_KEY_SQL = (
    f"SELECT * FROM {sql.merge_batch(sql.HISTORY, sql.BATCH, 'event_id')}"
)


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after merging a batch that adds a column: each event ID's first batch date."""
    inputs = Inputs(spark, data_dir)
    bronze = _create_bronze_table(inputs)
    latest_events = get_latest_versions(
        inputs.raw_events(), first_batch_date=F.min("batch_date")
    )
    merge_by_date(bronze, normalise_events(latest_events.drop("batch_date")))
    return bronze.declaring(latest_events.schema["first_batch_date"]).read()


_WITH_FIRST_DELIVERY = f"""(
    SELECT {sql.EVENT_COLUMNS}, min(batch_date) OVER (PARTITION BY event_id) AS first_batch_date
    FROM raw_events)"""

BRONZE_SCHEMA_EVOLUTION_SQL = f"""
SELECT * FROM {sql.merge_batch(sql.HISTORY, sql.cleaned(_WITH_FIRST_DELIVERY))}"""


def silver_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after merging the batch; redelivered events get the corrected user data."""
    inputs = Inputs(spark, data_dir)
    silver = create_lake(spark).silver
    silver.replace(inputs.silver())
    users = inputs.corrected_users()
    merge_by_date(
        silver, enrich(prepare_for_dimension_join(inputs.batch(), users), users)
    )
    return silver.read()


SILVER_LATE_MERGE_SQL = f"""
SELECT * FROM {sql.merge_batch(sql.SILVER, sql.enrich_events(sql.BATCH, sql.CORRECTED_USERS))}"""


def gold_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both gold tables after a late batch, recomputing only the affected dates."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(spark)
    history, users = inputs.history(), inputs.users()
    run_concurrently(
        spark,
        lambda: lake.bronze.replace(history),
        lambda: lake.publish_figures(
            aggregate_daily_metrics_from_bronze(history, users)
        ),
    )
    dates = merge_by_date(lake.bronze, inputs.batch())
    lake.publish_figures(
        aggregate_daily_metrics_from_bronze(lake.bronze.read(dates), users), dates
    )
    return lake.gold()


_MERGED_SILVER = sql.enrich_events(_MERGED_BRONZE, sql.USERS)

GOLD_LATE_REFRESH_SQL = f"SELECT * FROM {sql.join_gold_tables(_MERGED_SILVER)}"


def gold_custom_late_refresh(
    spark: SparkSession, data_dir: str, statement: str = EVENT_MIX_METRIC
) -> DataFrame:
    """Refresh only the affected dates of a SQL-defined gold table after a small late batch."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(spark)
    run_concurrently(
        spark,
        lambda: lake.bronze.replace(inputs.history()),
        lambda: lake.publish_metric("custom", statement, inputs.silver()),
    )
    dates = merge_by_date(lake.bronze, inputs.late_batch())
    silver = enrich(lake.bronze.read(dates), inputs.users())
    return lake.publish_metric("custom", statement, silver, dates).read()


GOLD_CUSTOM_LATE_REFRESH_SQL = f"""
SELECT event_date, country, event_type, {sql.ACTIVITY_METRICS}
FROM {sql.enrich_events(sql.merge_batch(sql.HISTORY, sql.LATE_BATCH), sql.USERS)} GROUP BY 1, 2, 3"""


def touched_history_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate merge size as incoming and existing rows per date, reading only affected dates."""
    inputs = Inputs(spark, data_dir)
    return estimate_merge_size(_create_bronze_table(inputs), inputs.batch())


TOUCHED_HISTORY_READ_SQL = f"""
SELECT b.event_date, batch_rows, count(h.value) AS stored_rows,
       coalesce(sum(h.value), 0) AS stored_value
FROM (SELECT event_date, count(*) AS batch_rows FROM {sql.BATCH} GROUP BY 1) b
LEFT JOIN {sql.HISTORY} h ON b.event_date IS NOT DISTINCT FROM h.event_date GROUP BY 1, 2"""


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each incoming event's upsert action: insert, ignore, unchanged, move or update."""
    inputs = Inputs(spark, data_dir)
    return build_change_log(inputs.deliveries(), inputs.history())


MERGE_CHANGE_LOG_SQL = f"""
SELECT b.event_id, CASE
         WHEN r.value IS NULL THEN 'insert'
         WHEN r.event_ts > b.event_ts OR (r.event_ts IS NOT NULL AND b.event_ts IS NULL)
              OR (r.event_ts IS NOT DISTINCT FROM b.event_ts AND r.value > b.value) THEN 'ignore'
         WHEN (r.user_id, r.event_type, r.event_ts, r.value)
              IS NOT DISTINCT FROM (b.user_id, b.event_type, b.event_ts, b.value) THEN 'unchanged'
         WHEN r.event_date IS DISTINCT FROM b.event_date THEN 'move' ELSE 'update' END AS action,
       r.event_date AS stored_event_date, b.event_date AS batch_event_date
FROM {sql.BATCH} b LEFT JOIN (
    SELECT * FROM {sql.HISTORY}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_ts DESC NULLS LAST) = 1
) r ON b.event_id IS NOT DISTINCT FROM r.event_id"""


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values of the published daily metrics that a merge would change."""
    inputs = Inputs(spark, data_dir)
    return preview_restatement(inputs.batch(), inputs.history(), inputs.users())


GOLD_RESTATEMENT_SQL = f"""
WITH published AS {sql.aggregate_activity(sql.SILVER)}, paired AS (
    SELECT event_date, country,
           coalesce(b.total_events, 0) AS events_before,
           coalesce(a.total_events, 0) AS events_after,
           coalesce(b.total_value, 0) AS value_before, coalesce(a.total_value, 0) AS value_after,
           coalesce(b.total_purchases, 0) AS purchases_before,
           coalesce(a.total_purchases, 0) AS purchases_after,
           coalesce(b.unique_users, 0) AS users_before, coalesce(a.unique_users, 0) AS users_after
    FROM published b FULL JOIN {sql.aggregate_activity(_MERGED_SILVER)} a USING (event_date, country))
SELECT * FROM paired WHERE event_date IN (SELECT event_date FROM published) AND (
    (events_before, purchases_before, users_before) <> (events_after, purchases_after, users_after)
    OR (value_before <> value_after AND abs(value_before - value_after) > 0.001))"""


def gold_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each batch revises the daily event counts, to show when they stabilise."""
    return build_revision_history(Inputs(spark, data_dir).raw_events())


GOLD_REVISION_HISTORY_SQL = f"""
WITH sent AS (
    SELECT event_id, batch_date, {sql.UTC_DATE} AS event_date FROM raw_events
    WHERE event_id IS NOT NULL AND event_ts IS NOT NULL),
snapshots AS (
    SELECT d.batch_date, event_id, max(event_date) AS now,
           max(event_date) FILTER (s.batch_date < d.batch_date) AS before
    FROM (SELECT DISTINCT batch_date FROM sent) d JOIN sent s ON s.batch_date <= d.batch_date
    GROUP BY 1, 2),
figures AS (
    SELECT event_date, batch_date,
           count(*) FILTER (now = event_date AND before IS DISTINCT FROM now) AS added,
           count(*) FILTER (now <> event_date) AS withdrawn,
           count(*) FILTER (now = event_date) AS total_events
    FROM (SELECT *, unnest(list_distinct([now, before])) AS event_date FROM snapshots)
    GROUP BY 1, 2)
SELECT *, total_events / nullif(arg_max(total_events, batch_date) OVER (PARTITION BY event_date), 0)
          AS final_share
FROM figures QUALIFY added + withdrawn > 0"""
