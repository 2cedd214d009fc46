"""Queries that build silver and gold from stored bronze, and backfill corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventstrata.functions.values import is_purchase
from eventstrata.jobs.repair import backfill, reenrich
from eventstrata.operators.dedup import clean_events
from eventstrata.operators.expectations import count_rule_violations
from eventstrata.operators.gold import (
    country_daily,
    aggregate_daily_metrics_from_bronze,
    days_to_purchase,
)
from eventstrata.plans import sql_terms as sql
from eventstrata.plans.inputs import Inputs, create_lake
from eventstrata.sources.table import repartition_by_date

REPORTING_ZONE = "America/New_York"

BACKFILL_FIRST = date(2026, 2, 9)
BACKFILL_LAST = date(2026, 2, 15)

EVENT_MIX_METRIC = """
SELECT event_date, country, event_type,
       count(event_id) AS total_events,
       sum(value) AS total_value,
       count_if(is_purchase) AS total_purchases,
       count(DISTINCT user_id) AS unique_users
FROM {silver}
GROUP BY ALL"""


def silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver: dated events with country, signup date, purchase flag and days since signup."""
    silver = create_lake(spark).silver
    silver.replace(Inputs(spark, data_dir).silver())
    return silver.read()


SILVER_ENRICH_SQL = f"SELECT * FROM {sql.SILVER}"


def silver_reenrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich the silver table with corrected user data and return the changed events."""
    inputs = Inputs(spark, data_dir)
    silver = create_lake(spark).silver
    silver.replace(inputs.silver())
    return reenrich(silver, inputs.corrected_users()).drop("event_date")


_CORRECTED_SILVER = sql.enrich_events(sql.HISTORY, sql.CORRECTED_USERS)

SILVER_REENRICH_SQL = f"""
SELECT o.event_id, o.event_ts, o.user_id, o.country AS old_country, n.country AS new_country,
       o.days_since_signup AS old_days_since_signup, n.days_since_signup AS new_days_since_signup
FROM {sql.SILVER} o JOIN {_CORRECTED_SILVER} n
  ON o.event_id IS NOT DISTINCT FROM n.event_id AND o.event_ts = n.event_ts
WHERE o.country <> n.country OR o.signup_date IS DISTINCT FROM n.signup_date"""


def silver_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows that violate each data quality rule, per day."""
    return count_rule_violations(Inputs(spark, data_dir).silver())


SILVER_EXPECTATIONS_SQL = f"""
WITH counts AS (
    SELECT event_date, count(*) AS row_count,
           count(*) FILTER (coalesce(event_id, '') = '') AS has_event_id,
           count(*) FILTER (coalesce(user_id, '') = '') AS has_user_id,
           count(*) FILTER (regexp_matches(coalesce(event_type, ''), '^ | $|^$')) AS has_tidy_type,
           count(*) FILTER (NOT isfinite(value)) AS has_finite_value,
           count(*) FILTER (country = 'UNKNOWN') AS has_country,
           count(*) FILTER (event_date < signup_date) AS is_not_before_signup,
           count(*) FILTER (is_purchase AND value = 0) AS is_not_a_free_purchase
    FROM {sql.SILVER} GROUP BY 1)
SELECT event_date, rule, violations, row_count, violations / row_count AS violation_share
FROM (UNPIVOT counts ON COLUMNS('^(has|is)_') INTO NAME rule VALUE violations)"""


def gold_country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily events, value, purchases and distinct users per country."""
    inputs = Inputs(spark, data_dir)
    table = create_lake(spark).country_daily
    metrics = aggregate_daily_metrics_from_bronze(inputs.history(), inputs.users())
    table.replace(repartition_by_date(country_daily(metrics)), grouped=True)
    return table.read()


GOLD_COUNTRY_DAILY_SQL = f"SELECT * FROM {sql.aggregate_activity(sql.SILVER)}"


def gold_days_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average days from signup to purchase, per day and country."""
    inputs = Inputs(spark, data_dir)
    table = create_lake(spark).days_to_purchase
    metrics = aggregate_daily_metrics_from_bronze(
        inputs.history().filter(is_purchase()), inputs.users()
    )
    table.replace(repartition_by_date(days_to_purchase(metrics)), grouped=True)
    return table.read()


GOLD_DAYS_TO_PURCHASE_SQL = f"""
SELECT event_date, country, avg_days_to_purchase FROM {sql.join_gold_tables(sql.SILVER)}
WHERE avg_days_to_purchase IS NOT NULL"""


def gold_custom_sql(
    spark: SparkSession, data_dir: str, statement: str = EVENT_MIX_METRIC
) -> DataFrame:
    """Publish a gold table from SQL over `{silver}` (default: daily metrics by event type)."""
    silver = Inputs(spark, data_dir).silver()
    return create_lake(spark).publish_metric("custom", statement, silver).read()


GOLD_EVENT_MIX_SQL = f"""
SELECT event_date, country, event_type, {sql.ACTIVITY_METRICS} FROM {sql.SILVER} GROUP BY 1, 2, 3"""


def gold_country_daily_in_zone(
    spark: SparkSession, data_dir: str, zone: str = REPORTING_ZONE
) -> DataFrame:
    """Aggregate incoming events by country and local date in the time zone `zone`."""
    inputs = Inputs(spark, data_dir)
    return country_daily(
        aggregate_daily_metrics_from_bronze(
            clean_events(inputs.deliveries(), zone), inputs.users()
        )
    )


_BATCH_IN_ZONE = f"""(
    SELECT * REPLACE (CAST(event_ts AT TIME ZONE '{REPORTING_ZONE}' AS DATE) AS event_date)
    FROM {sql.BATCH})"""

GOLD_COUNTRY_DAILY_IN_ZONE_SQL = f"""
SELECT * FROM {sql.aggregate_activity(sql.enrich_events(_BATCH_IN_ZONE, sql.USERS))}"""


def medallion_day_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Backfill `first` through `last` with corrected user data and return the activity table."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.stored_lake()
    backfill(lake, inputs.corrected_users(), first, last)
    return lake.country_daily.read()


_IS_BACKFILLED = (
    f"event_date BETWEEN DATE '{BACKFILL_FIRST}' AND DATE '{BACKFILL_LAST}'"
)

MEDALLION_DAY_BACKFILL_SQL = f"""
SELECT * FROM {sql.aggregate_activity(sql.SILVER)} WHERE NOT {_IS_BACKFILLED}
UNION ALL SELECT * FROM {sql.aggregate_activity(_CORRECTED_SILVER)} WHERE {_IS_BACKFILLED}"""
