"""User activity and engagement queries."""

from pyspark.sql import DataFrame, SparkSession

from eventstrata.operators import engagement
from eventstrata.operators.identity import resolve_identities
from eventstrata.operators.sessions import detect_bursts, sessions
from eventstrata.operators.volume import detect_volume_anomalies
from eventstrata.plans import sql_terms as sql
from eventstrata.plans.inputs import Inputs

_PURCHASE_TOTALS = """
    count(*) FILTER (event_type = 'PURCHASE') AS purchases,
    coalesce(sum(value) FILTER (event_type = 'PURCHASE'), 0) AS purchase_value"""


def user_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, purchases and longest streak of active days."""
    events = engagement.filter_user_events(Inputs(spark, data_dir).history())
    return engagement.lifetime_summary(engagement.user_days(events))


USER_LIFETIME_SUMMARY_SQL = f"""
WITH numbered AS (
    SELECT *, event_date - CAST(
        dense_rank() OVER (PARTITION BY user_id ORDER BY event_date) AS INTEGER) AS streak
    FROM {sql.USER_EVENTS})
SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS event_count,
       count(DISTINCT event_date) AS active_days, max(streak_days) AS longest_streak,
       {_PURCHASE_TOTALS}, max(event_ts) FILTER (event_type = 'PURCHASE') AS last_purchase_ts
FROM (SELECT *, count(DISTINCT event_date) OVER (PARTITION BY user_id, streak) AS streak_days
      FROM numbered)
GROUP BY 1"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap."""
    return sessions(Inputs(spark, data_dir).history())


USER_SESSIONS_SQL = f"""
SELECT user_id, session_number, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS event_count, {_PURCHASE_TOTALS}
FROM {sql.sessionize("stored_events")} GROUP BY 1, 2"""


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's busiest minute, flagging ten or more events as likely bot activity."""
    return detect_bursts(Inputs(spark, data_dir).history())


BURST_USERS_SQL = f"""
SELECT user_id, count(*) AS event_count, max(events) AS peak_events,
       first(event_ts ORDER BY events DESC, event_ts) AS peak_start, max(events) >= 10 AS flagged
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_ts)
                             RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS events
    FROM {sql.USER_EVENTS})
GROUP BY 1"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by week and country with subtotals, counting distinct users per level."""
    inputs = Inputs(spark, data_dir)
    return engagement.weekly_rollup(inputs.history(), inputs.users())


ACTIVITY_ROLLUP_SQL = f"""
SELECT ['week_country', 'week', 'country', 'total'][grouping(week_start, country) + 1] AS grain,
       week_start, country, {sql.ACTIVITY_METRICS}
FROM (SELECT *, {sql.WEEK_START} AS week_start FROM {sql.SILVER})
GROUP BY CUBE (week_start, country) HAVING count(*) > 0"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active user counts per country."""
    return engagement.count_rolling_active_users(Inputs(spark, data_dir).user_days())


ROLLING_ACTIVE_USERS_SQL = f"""
WITH visits AS (SELECT DISTINCT event_date, country, user_id FROM {sql.SILVER})
SELECT d.event_date, d.country,
       count(DISTINCT user_id) FILTER (v.event_date = d.event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (v.event_date > d.event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, users_1d / nullif(users_28d, 0) AS stickiness
FROM (SELECT DISTINCT event_date, country FROM visits) d
JOIN visits v ON v.country = d.country AND v.event_date BETWEEN d.event_date - 27 AND d.event_date
GROUP BY 1, 2"""


def weekly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's active users (new, retained or returned) and lapsed users."""
    return engagement.weekly_growth(Inputs(spark, data_dir).history())


WEEKLY_USER_GROWTH_SQL = f"""
WITH weeks AS (SELECT DISTINCT user_id, {sql.WEEK_START} AS week_start FROM {sql.USER_EVENTS}),
neighbours AS (
    SELECT *, lag(week_start) OVER in_time AS previous, lead(week_start) OVER in_time AS following
    FROM weeks WINDOW in_time AS (PARTITION BY user_id ORDER BY week_start))
SELECT week_start, count(*) AS active_users, count(*) - count(previous) AS new_users,
       count(*) FILTER (previous = week_start - 7) AS retained_users,
       count(*) FILTER (previous < week_start - 7) AS returned_users,
       (SELECT count(*) FROM neighbours p WHERE p.week_start = n.week_start - 7
        AND p.following IS DISTINCT FROM n.week_start) AS lapsed_users
FROM neighbours n GROUP BY 1"""


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative value per user by weekly signup cohort and cohort age."""
    inputs = Inputs(spark, data_dir)
    return engagement.cohort_retention(inputs.user_days(), inputs.users())


SIGNUP_COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT user_id, CAST(date_trunc('week', signup_date) AS DATE) AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM {sql.USERS}),
ages AS (
    SELECT cohort_week, days_since_signup // 7 AS age_weeks, cohort_users,
           count(DISTINCT user_id) AS active_users, {_PURCHASE_TOTALS}
    FROM {sql.SILVER} JOIN members USING (user_id) WHERE days_since_signup >= 0 GROUP BY 1, 2, 3)
SELECT cohort_week, age_weeks, cohort_users, active_users, active_users / cohort_users AS retention,
       purchase_value, sum(purchase_value) OVER (PARTITION BY cohort_week ORDER BY age_weeks)
       / cohort_users AS value_per_user
FROM ages"""


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each country's daily events against its previous two weeks."""
    return detect_volume_anomalies(Inputs(spark, data_dir).daily_volume())


DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH volume AS {sql.aggregate_activity(sql.SILVER)}, filled AS (
    SELECT event_date, country, coalesce(total_events, 0) AS total_events
    FROM (SELECT country, unnest((SELECT list(DISTINCT event_date) FROM volume)) AS event_date
          FROM (SELECT DISTINCT country FROM volume))
    LEFT JOIN volume USING (event_date, country))
SELECT *, avg(total_events) OVER earlier AS baseline_mean,
       stddev_samp(total_events) OVER earlier AS baseline_sd,
       CASE WHEN abs(total_events - baseline_mean) <= 3 * baseline_sd + 1e-9 THEN 'normal'
            WHEN total_events > baseline_mean THEN 'spike' ELSE 'drop' END AS verdict
FROM filled
WINDOW earlier AS (PARTITION BY country ORDER BY event_date
                   RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY count(*) OVER earlier = 14"""


def linked_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids linked by shared event ids, to show how much they inflate user counts."""
    return resolve_identities(Inputs(spark, data_dir).deliveries())


LINKED_USER_IDS_SQL = """
WITH RECURSIVE senders AS (SELECT DISTINCT event_id, user_id FROM raw_events WHERE user_id <> ''),
spokes AS (
    SELECT user_id AS one, min(user_id) OVER (PARTITION BY event_id) AS other
    FROM senders WHERE event_id <> ''),
links AS (SELECT one, other FROM spokes UNION SELECT other, one FROM spokes),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM senders
    UNION SELECT other, origin FROM reached JOIN links ON one = user_id WHERE origin < other)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY 1"""
