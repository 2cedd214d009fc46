"""Aggregate silver events into the daily metrics published in the gold layer.

Events are pre-aggregated to one row per user and day. This gives exact distinct user counts
without sending all rows of a very active user or a large country to a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from eventstrata.functions.values import rounded_ratio, sum_or_zero
from eventstrata.operators.engagement import user_days
from eventstrata.operators.enrich import enrich_user_days
from eventstrata.schemas import COUNTRY_DAILY_SCHEMA, DAYS_TO_PURCHASE_SCHEMA

GRAIN = ["event_date", "country"]


def aggregate_daily_metrics(silver: DataFrame) -> DataFrame:
    """Compute the metrics for both gold tables per day and country in a single pass."""
    purchase_lag = when(
        col("is_purchase") & _is_after_signup(), col("days_since_signup")
    )
    user_days_df = silver.groupBy(*GRAIN, "user_id").agg(
        count("event_id").alias("total_events"),
        F.sum("value").alias("total_value"),
        count_if("is_purchase").alias("purchases"),
        count(purchase_lag).alias("waits"),
        F.sum(purchase_lag).alias("days_waited"),
    )
    return _aggregate_user_days(user_days_df)


def aggregate_daily_metrics_from_bronze(
    bronze: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute `aggregate_daily_metrics` directly from `bronze`, for jobs that don't store silver.

    Users are joined after pre-aggregation, so raw events are never shuffled, regardless of the
    size of the users table.
    """
    post_signup_purchases = when(_is_after_signup(), col("purchases"))
    user_days_df = enrich_user_days(user_days(bronze), users)
    return _aggregate_user_days(
        user_days_df.withColumns(
            {
                "waits": post_signup_purchases,
                "days_waited": post_signup_purchases * col("days_since_signup"),
            }
        )
    )


def country_daily(daily_metrics: DataFrame) -> DataFrame:
    """Select the daily activity metrics: events, value, purchases and exact distinct users."""
    return daily_metrics.select(COUNTRY_DAILY_SCHEMA.names)


def days_to_purchase(daily_metrics: DataFrame) -> DataFrame:
    """Select the average days from signup to purchase, with each purchase weighted equally.

    Purchases made before signup or by users without a signup date are excluded.
    """
    return daily_metrics.filter(isnotnull("avg_days_to_purchase")).select(
        DAYS_TO_PURCHASE_SCHEMA.names
    )


def compute_sql_metric(silver: DataFrame, statement: str) -> DataFrame:
    """Compute a daily metric from a SELECT over `{silver}`. Escape other braces by doubling them.

    The statement runs as a subquery, so DDL and DML statements fail to parse.
    """
    query = f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)"
    metric = silver.sparkSession.sql(query, silver=silver)
    if ("event_date", "date") not in metric.dtypes:
        raise ValueError("a gold metric needs a column event_date of type date")
    return metric


def _aggregate_user_days(user_days_df: DataFrame) -> DataFrame:
    post_signup_purchases = F.sum("waits")
    avg_days = when(
        post_signup_purchases > 0,
        rounded_ratio(F.sum("days_waited"), post_signup_purchases),
    )
    return user_days_df.groupBy(GRAIN).agg(
        F.sum("total_events").alias("total_events"),
        sum_or_zero("total_value").alias("total_value"),
        F.sum("purchases").alias("total_purchases"),
        count("user_id").alias("unique_users"),
        avg_days.alias("avg_days_to_purchase"),
    )


def _is_after_signup() -> Column:
    return col("days_since_signup") >= 0
