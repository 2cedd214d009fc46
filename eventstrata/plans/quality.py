"""Queries that report on the quality of incoming data."""

from pyspark.sql import DataFrame, SparkSession

from eventstrata.operators import quality
from eventstrata.plans import sql_terms as sql
from eventstrata.schemas import EVENT_SCHEMA
from eventstrata.sources.dataset import Dataset
from eventstrata.sources.events import parse_lines


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and corrupt record counts and a quality status, per input file and overall."""
    return quality.compute_file_quality(
        parse_lines(Dataset(spark, data_dir).event_lines())
    )


INGEST_QUALITY_REPORT_SQL = f"""
SELECT file_name, count(*) AS records, count(reason) AS corrupt_records,
       count(reason) / count(*) AS corrupt_share,
       CASE count(reason) WHEN 0 THEN 'all_good' WHEN count(*) THEN 'all_bad'
            ELSE 'some_bad' END AS verdict
FROM {sql.records()} GROUP BY ROLLUP (file_name) HAVING count(*) > 0"""


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON field names and types per batch date to detect schema drift."""
    return quality.compute_field_drift(Dataset(spark, data_dir).event_lines())


JSON_FIELD_DRIFT_SQL = f"""
WITH elements AS (
    SELECT batch_date,
           unnest(if(json_type(line) = 'ARRAY', json_extract(line, '$[*]'), [line::JSON])) AS object
    FROM (SELECT batch_date, if(json_valid(line), line, NULL) AS line FROM event_lines)),
fields AS (
    SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM elements
    WHERE json_type(object) = 'OBJECT')
SELECT batch_date, field_name, kind AS json_type, count(*) AS objects,
       field_name IN {tuple(EVENT_SCHEMA.names)} AS declared,
       min(batch_date) OVER (PARTITION BY field_name, kind) AS first_seen
FROM (
    SELECT *, json_type(object, '/' || field_name.replace('~', '~0').replace('/', '~1')) AS found,
           CASE WHEN found = 'VARCHAR' THEN 'string'
                WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(found) END AS kind
    FROM fields)
GROUP BY batch_date, field_name, kind"""


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and distinct values in each event column per batch."""
    return quality.profile_columns(Dataset(spark, data_dir).raw_events())


FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT batch_date, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER (CAST({name} AS VARCHAR) = '') AS empty_count,
           count(DISTINCT {name}) AS distinct_count
    FROM raw_events GROUP BY 1""" for name in EVENT_SCHEMA.names)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates from conflicting versions before deduplication."""
    return quality.find_duplicate_ids(Dataset(spark, data_dir).raw_events())


DUPLICATE_AUDIT_SQL = f"""
SELECT event_id, count(*) AS copies,
       count(DISTINCT (user_id, event_type, event_ts, value)) AS versions,
       count(DISTINCT {sql.UTC_DATE}) AS event_dates,
       min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date,
       CASE WHEN versions = 1 THEN 'exact_copy' WHEN event_dates > 1 THEN 'moved'
            ELSE 'conflict' END AS kind
FROM raw_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event date's completeness by days of lag, to size the late-arrival window."""
    return quality.compute_arrival_lags(Dataset(spark, data_dir).raw_events())


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT event_date, lag_days, count(*) AS row_count, max(share) AS complete_share
FROM (
    SELECT {sql.UTC_DATE} AS event_date, CAST(batch_date - event_date AS INTEGER) AS lag_days,
           cume_dist() OVER (PARTITION BY event_date ORDER BY batch_date) AS share
    FROM raw_events WHERE event_ts IS NOT NULL)
GROUP BY 1, 2"""
