"""Queries on the user dimension, its updates and its change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventstrata.jobs.user_table import UserTable
from eventstrata.operators.users import (
    with_country_as_of,
    diagnose_unknown_countries,
    build_country_history,
    find_near_match_user_ids,
)
from eventstrata.plans import sql_terms as sql
from eventstrata.plans.inputs import Inputs
from eventstrata.runtime import new_workspace_path
from eventstrata.schemas import USER_SCHEMA


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per user in the users file, with its source row count."""
    return Inputs(spark, data_dir).users()


USER_DIMENSION_SQL = f"SELECT * FROM {sql.USERS}"


def user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table after upserting corrections and new users."""
    inputs = Inputs(spark, data_dir)
    table = UserTable(spark, new_workspace_path(spark, "user-table"))
    table.create(inputs.users())
    table.upsert(inputs.user_updates())
    return table.read().select(*USER_SCHEMA.names, "action")


USER_UPSERT_SQL = f"SELECT * FROM {sql.CORRECTED_USERS}"

_EFFECTIVE_UPDATES = """(
    SELECT user_id, changed_at, update_id, coalesce(nullif(country, ''), 'UNKNOWN') AS country
    FROM user_updates WHERE user_id <> ''
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1)"""


def user_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's SCD Type 2 country history from the users file and its updates."""
    inputs = Inputs(spark, data_dir)
    return build_country_history(inputs.users(), inputs.user_updates())


USER_COUNTRY_HISTORY_SQL = f"""
WITH states AS (
    SELECT user_id, changed_at, country FROM {_EFFECTIVE_UPDATES}
    UNION ALL SELECT user_id, NULL, coalesce(country, 'UNKNOWN') FROM {sql.USERS}),
moves AS (
    SELECT * FROM states QUALIFY country IS DISTINCT FROM
        lag(country) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST))
SELECT user_id, CAST(row_number() OVER in_time AS INTEGER) AS version, country,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM moves WINDOW in_time AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)"""


def silver_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's country as of each event, so that later updates don't affect past events."""
    inputs = Inputs(spark, data_dir)
    events = inputs.stored_events().select("event_id", "user_id", "event_ts")
    timestamped_events = events.filter(col("event_ts").isNotNull())
    return with_country_as_of(timestamped_events, inputs.users(), inputs.user_updates())


SILVER_COUNTRY_AS_OF_SQL = f"""
SELECT event_id, s.user_id, event_ts, coalesce(c.country, s.country) AS country, update_id
FROM {sql.SILVER} s ASOF LEFT JOIN {_EFFECTIVE_UPDATES} c
  ON s.user_id = c.user_id AND s.event_ts >= c.changed_at"""


def unknown_country_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events with a known country, and those with an unknown country by cause."""
    inputs = Inputs(spark, data_dir)
    return diagnose_unknown_countries(inputs.history(), inputs.users())


UNKNOWN_COUNTRY_CAUSES_SQL = f"""
SELECT event_date, cause, count(*) AS row_count, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share
FROM (
    SELECT event_date, h.user_id, CASE
        WHEN coalesce(h.user_id, '') = '' THEN 'no_user' WHEN u.user_id IS NULL THEN 'unlisted'
        WHEN coalesce(country, 'UNKNOWN') = 'UNKNOWN' THEN 'no_country' ELSE 'known' END AS cause
    FROM {sql.HISTORY} h LEFT JOIN {sql.USERS} u ON h.user_id = u.user_id
    WHERE event_date IS NOT NULL)
GROUP BY 1, 2"""


def user_id_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched user IDs differing from a known ID only in padding, case or leading zeros."""
    inputs = Inputs(spark, data_dir)
    return find_near_match_user_ids(inputs.stored_events(), inputs.users())


_LIKENESS = r"regexp_replace(lower(trim(user_id, ' ')), '^0*(\d+)$', '\1')"

USER_ID_NEAR_MISSES_SQL = f"""
SELECT e.user_id, min(u.user_id) AS listed_user_id, count(*) AS candidates, row_count
FROM (SELECT user_id, {_LIKENESS} AS likeness, count(*) AS row_count FROM stored_events
      ANTI JOIN {sql.USERS} USING (user_id) GROUP BY 1) e
JOIN (SELECT user_id, {_LIKENESS} AS likeness FROM {sql.USERS}) u USING (likeness)
WHERE likeness <> '' GROUP BY e.user_id, row_count"""
