"""Queries that delete lake data: stale duplicate cleanup, user erasure and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from eventstrata.jobs.medallion import run
from eventstrata.jobs.reconcile import (
    aggregate_by_date,
    combine_daily_totals,
    count_stored_rows,
)
from eventstrata.jobs.removal import erase_users, expire, remove_stale_duplicates
from eventstrata.plans import sql_terms as sql
from eventstrata.plans.inputs import Inputs, create_lake, create_quarantine
from eventstrata.runtime import materialise, run_concurrently
from eventstrata.sources.table import build_date_filter

FIRST_KEPT_DATE = date(2026, 2, 2)


def medallion_copy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stale duplicates left by date changes from every layer; return both gold tables."""
    lake = Inputs(spark, data_dir).stored_lake()
    remove_stale_duplicates(lake)
    return lake.gold()


_LATEST_COPIES = f"""(
    SELECT * FROM {sql.SILVER}
    QUALIFY event_id IS NULL OR event_ts = max(event_ts) OVER (PARTITION BY event_id))"""

MEDALLION_COPY_SWEEP_SQL = f"SELECT * FROM {sql.join_gold_tables(_LATEST_COPIES)}"


def medallion_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all erasure requests, then count rows per date in the quarantine and every layer."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(spark)
    quarantine = create_quarantine(spark)
    lines = inputs.event_lines().union(inputs.relay_lines())
    events_path, users_path = run_concurrently(
        spark, lambda: inputs.event_files(lines), inputs.user_files
    )
    run(spark, events_path, users_path, lake.root, quarantine.path)
    erase_users(lake, quarantine, inputs.erasure_requests())
    return count_stored_rows(lake, quarantine)


_ALL_LINES = """(
    SELECT file_name, batch_date, line FROM event_lines
    UNION ALL SELECT file_name, batch_date, line FROM relay_lines)"""

_NAMED_USERS = r"""
    [try(if(sent[1] = '"', sent || '"', sent) ->> '$') FOR sent IN
     regexp_extract_all(line, '"user_id"\s*:\s*("(?:[^"\\]|\\.)*|[\w.+-]+)', 1)]"""

_REJECTS_OF_OTHERS = f"""(
    WITH rejected AS (SELECT * FROM {sql.records(lines=_ALL_LINES)} WHERE reason IS NOT NULL)
    SELECT * FROM rejected ANTI JOIN (
        SELECT line FROM (SELECT line, unnest({_NAMED_USERS}) AS user_id FROM rejected)
        JOIN erasure_requests USING (user_id)) USING (line))"""

_BRONZE_OF_OTHERS = f"""(
    SELECT * FROM {sql.ingest_lines(lines=_ALL_LINES)} ANTI JOIN erasure_requests USING (user_id))"""

MEDALLION_USER_ERASURE_SQL = "SELECT * FROM " + sql.count_rows_by_layer(
    _REJECTS_OF_OTHERS,
    _BRONZE_OF_OTHERS,
    sql.enrich_events(_BRONZE_OF_OTHERS, sql.CSV_USERS),
)


def medallion_retention(
    spark: SparkSession, data_dir: str, first_kept: date = FIRST_KEPT_DATE
) -> DataFrame:
    """Apply retention and report expired rows, rejected late rows and layer totals per date."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.stored_lake()
    # Materialise the counts before `expire` replaces the underlying files.
    counts_before = materialise(
        aggregate_by_date(lake.bronze, expired_rows=count("*")), "counts"
    )
    expired_dates = expire(lake, first_kept)
    lake.promote(lake.merge(inputs.late_batch()), inputs.users())
    return combine_daily_totals(
        counts_before.filter(build_date_filter(expired_dates)),
        aggregate_by_date(lake.admission.refused, refused_rows=count("*")),
        aggregate_by_date(lake.bronze, bronze_rows=count("*")),
        aggregate_by_date(lake.silver, silver_rows=count("*")),
        aggregate_by_date(lake.days_to_purchase, gold_days_rows=count("*")),
        aggregate_by_date(
            lake.country_daily,
            gold_events=F.sum("total_events"),
            gold_value=F.sum("total_value"),
            gold_users=F.sum("unique_users"),
        ),
        counts_before.select("event_date"),
        inputs.late_batch().select("event_date"),
    )


_IS_EXPIRED = f"coalesce(event_date < DATE '{FIRST_KEPT_DATE}', false)"

_KEPT_BRONZE = sql.merge_batch(
    f"(SELECT * FROM {sql.HISTORY} WHERE NOT {_IS_EXPIRED})",
    f"(SELECT * FROM {sql.LATE_BATCH} WHERE NOT {_IS_EXPIRED})",
)

MEDALLION_RETENTION_SQL = f"""
WITH bronze AS {_KEPT_BRONZE},
published AS (SELECT * FROM bronze UNION ALL SELECT * FROM {sql.HISTORY} WHERE {_IS_EXPIRED}),
parts AS (
    SELECT event_date, if({_IS_EXPIRED}, 'expired', '') AS part FROM {sql.HISTORY}
    UNION ALL SELECT event_date, if({_IS_EXPIRED}, 'refused', '') FROM {sql.LATE_BATCH}
    UNION ALL SELECT event_date, 'kept' FROM bronze
    UNION ALL BY NAME SELECT * FROM {sql.join_gold_tables(sql.enrich_events("published", sql.USERS))})
SELECT event_date, count(*) FILTER (part = 'expired') AS expired_rows,
       count(*) FILTER (part = 'refused') AS refused_rows,
       count(*) FILTER (part = 'kept') AS bronze_rows,
       count(event_date) FILTER (part = 'kept') AS silver_rows,
       count(avg_days_to_purchase) AS gold_days_rows,
       CAST(coalesce(sum(total_events), 0) AS BIGINT) AS gold_events,
       coalesce(sum(total_value), 0) AS gold_value,
       CAST(coalesce(sum(unique_users), 0) AS BIGINT) AS gold_users
FROM parts GROUP BY 1"""
