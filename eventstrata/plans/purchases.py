"""Queries on purchase conversion, timing and value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventstrata.operators import purchases
from eventstrata.operators.clipping import clip_purchase_values
from eventstrata.operators.reach import (
    compute_purchase_probability,
    count_type_transitions,
)
from eventstrata.plans import sql_terms as sql
from eventstrata.plans.inputs import Inputs

OBSERVED_FIRST = date(2026, 1, 5)
OBSERVED_LAST = date(2026, 3, 1)


def _load_daily_purchases(inputs: Inputs) -> DataFrame:
    return purchases.aggregate_daily_purchases(inputs.history(), inputs.users())


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each funnel stage (view, click, purchase) per day and country."""
    inputs = Inputs(spark, data_dir)
    return purchases.compute_funnel(inputs.history(), inputs.users())


PURCHASE_FUNNEL_SQL = f"""
WITH views AS (
    SELECT *, min(event_ts) FILTER (event_type = 'VIEW')
              OVER (PARTITION BY user_id, event_date) AS viewed_at
    FROM {sql.SILVER} WHERE user_id <> ''),
clicks AS (
    SELECT *, min(event_ts) FILTER (event_type = 'CLICK' AND event_ts > viewed_at)
              OVER (PARTITION BY user_id, event_date) AS clicked_at
    FROM views WHERE viewed_at IS NOT NULL)
SELECT event_date, country, count(DISTINCT user_id) AS viewed,
       count(DISTINCT user_id) FILTER (clicked_at IS NOT NULL) AS clicked,
       count(DISTINCT user_id) FILTER (is_purchase AND event_ts > clicked_at) AS purchased,
       purchased / viewed AS conversion
FROM clicks GROUP BY 1, 2"""


def days_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days from signup to first purchase for buyers in each country."""
    return purchases.compute_time_to_first_purchase(
        _load_daily_purchases(Inputs(spark, data_dir))
    )


DAYS_TO_FIRST_PURCHASE_SQL = f"""
SELECT country, count(*) AS buyers, {sql.rounded_mean("wait")} AS avg_days,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_days,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT user_id, country, min(days_since_signup) AS wait FROM {sql.SILVER}
      WHERE is_purchase AND days_since_signup >= 0 GROUP BY 1, 2)
GROUP BY 1"""


def first_purchase_survival(
    spark: SparkSession,
    data_dir: str,
    first: date = OBSERVED_FIRST,
    last: date = OBSERVED_LAST,
) -> DataFrame:
    """Compute Kaplan-Meier curves of new users' time to first purchase, censoring non-buyers."""
    inputs = Inputs(spark, data_dir)
    return purchases.compute_survival_curve(
        _load_daily_purchases(inputs), inputs.users(), first, last
    )


_OBSERVED = f"BETWEEN DATE '{OBSERVED_FIRST}' AND DATE '{OBSERVED_LAST}'"

FIRST_PURCHASE_SURVIVAL_SQL = f"""
WITH followed AS (
    SELECT coalesce(country, 'UNKNOWN') AS country, wait,
           coalesce(wait, DATE '{OBSERVED_LAST}' - signup_date) AS days
    FROM {sql.USERS} LEFT JOIN (
        SELECT user_id, min(days_since_signup) AS wait FROM {sql.SILVER}
        WHERE is_purchase AND days_since_signup >= 0 AND event_date {_OBSERVED} GROUP BY 1
    ) USING (user_id) WHERE signup_date {_OBSERVED}),
steps AS (
    SELECT country, wait AS days_since_signup,
           (SELECT count(*) FROM followed o WHERE o.country = f.country AND o.days >= f.wait)
           AS at_risk, count(*) AS buyers
    FROM followed f WHERE wait IS NOT NULL GROUP BY country, wait)
SELECT *, product(1 - buyers / at_risk) OVER (PARTITION BY country ORDER BY days_since_signup)
          AS not_yet_bought
FROM steps"""


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by purchase value per week and country."""
    return purchases.top_spenders(_load_daily_purchases(Inputs(spark, data_dir)))


TOP_SPENDERS_SQL = f"""
SELECT week_start, country, CAST(row_number() OVER (
           PARTITION BY week_start, country ORDER BY purchase_value DESC, user_id) AS INTEGER)
       AS place, user_id, purchases, purchase_value
FROM (
    SELECT {sql.WEEK_START} AS week_start, country, user_id, count(*) AS purchases,
           coalesce(CAST(round(TRY_CAST(sum(value) AS DECIMAL(30, 8)), 2) AS DOUBLE), sum(value))
           AS purchase_value
    FROM {sql.SILVER} WHERE is_purchase AND user_id <> '' GROUP BY 1, 2, 3)
QUALIFY place <= 10"""


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a session's probability of reaching a purchase from each event type, per country."""
    inputs = Inputs(spark, data_dir)
    return compute_purchase_probability(
        count_type_transitions(inputs.history(), inputs.users())
    )


def purchase_value_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical purchase value per country, excluding outliers such as amounts in cents."""
    return clip_purchase_values(Inputs(spark, data_dir).silver())
