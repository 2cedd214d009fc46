"""Purchase reports: conversion funnel, time to first purchase and top spenders."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    product,
    row_number,
    when,
)

from eventstrata.functions.dates import week_start
from eventstrata.functions.values import country_or_unknown, rounded_ratio
from eventstrata.operators.engagement import user_days, filter_user_events
from eventstrata.operators.enrich import enrich_user_days
from eventstrata.operators.gold import GRAIN
from eventstrata.operators.skew import join_dimension
from eventstrata.runtime import materialise
from eventstrata.schemas import CLICK, PURCHASE, VIEW

_USER_DAY_KEYS = ("user_id", "event_date")


def aggregate_daily_purchases(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate and enrich purchases per user and day. Other events are filtered out at the scan."""
    return enrich_user_days(
        user_days(filter_user_events(bronze).filter(_is_event_type(PURCHASE))), users
    )


def compute_funnel(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Count users at each stage of the view -> click -> purchase funnel, per day and country.

    A user completes the funnel if any click falls between their first view and their last purchase
    of the day. This needs an aggregation and one lookup per click, and avoids sorting events.
    """
    events = filter_user_events(bronze)

    def timestamp_for(event_type: str) -> Column:
        return when(_is_event_type(event_type), col("event_ts"))

    bounds = (
        events.filter(col("event_type").isin(VIEW, PURCHASE))
        .groupBy(*_USER_DAY_KEYS)
        .agg(
            F.min(timestamp_for(VIEW)).alias("viewed_at"),
            F.max(timestamp_for(PURCHASE)).alias("bought_at"),
        )
        .filter(col("viewed_at") < col("bought_at"))
    )
    clicks = join_dimension(
        events.filter(_is_event_type(CLICK)),
        materialise(bounds, "funnel-bounds"),
        *_USER_DAY_KEYS
    )
    is_within_bounds = (col("viewed_at") < col("event_ts")) & (
        col("event_ts") < col("bought_at")
    )
    viewers = (
        events.filter(_is_event_type(VIEW))
        .unionByName(clicks, allowMissingColumns=True)
        .groupBy(*_USER_DAY_KEYS)
        .agg(
            F.min(timestamp_for(VIEW)).alias("first_view"),
            F.max(timestamp_for(CLICK)).alias("last_click"),
            bool_or(is_within_bounds).alias("purchased"),
        )
        .filter(col("first_view").isNotNull())
    )
    return (
        enrich_user_days(viewers, users)
        .groupBy(GRAIN)
        .agg(
            count("*").alias("viewed"),
            count_if(col("last_click") > col("first_view")).alias("clicked"),
            count_if("purchased").alias("purchased"),
        )
        .withColumn("conversion", col("purchased") / col("viewed"))
    )


def compute_time_to_first_purchase(daily_purchases: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 days from signup to first purchase per country.

    `daily_purchases` is the output of `aggregate_daily_purchases`. Durations are whole days, so
    exact percentiles can be computed from a histogram without sorting buyers.
    """
    country_window = Window.partitionBy("country")
    buyer_count = F.sum("count")
    histogram = (
        _compute_days_to_first_purchase(daily_purchases)
        .groupBy("country", "wait")
        .count()
        .withColumns(
            {
                "up_to": buyer_count.over(country_window.orderBy("wait")),
                "all": buyer_count.over(country_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("up_to") >= percent * col("all"), col("wait")))

    return histogram.groupBy("country").agg(
        buyer_count.alias("buyers"),
        rounded_ratio(F.sum(col("wait") * col("count")), buyer_count).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def compute_survival_curve(
    daily_purchases: DataFrame, users: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the share of new users yet to purchase (Kaplan-Meier), per country and day.

    The cohort is users who signed up from `start_date` to `end_date`. Those with no purchase by
    `end_date` are right-censored, rather than dropped or assumed never to buy. `daily_purchases`
    is the output of `aggregate_daily_purchases`.
    """
    first_purchases = _compute_days_to_first_purchase(
        daily_purchases.filter(col("event_date").between(start_date, end_date))
    ).drop("country")
    observed_days = coalesce("wait", datediff(lit(end_date), "signup_date"))
    country_window = Window.partitionBy("country")
    at_risk = F.sum("leaving").over(country_window.orderBy(desc("days_since_signup")))
    survival = product(1 - col("buyers") / col("at_risk"))
    return (
        users.filter(col("signup_date").between(start_date, end_date))
        .join(first_purchases, "user_id", "left")
        .groupBy(
            country_or_unknown().alias("country"),
            observed_days.alias("days_since_signup"),
        )
        .agg(count("*").alias("leaving"), count("wait").alias("buyers"))
        .select("country", "days_since_signup", at_risk.alias("at_risk"), "buyers")
        .filter(col("buyers") > 0)
        .withColumn(
            "not_yet_bought", survival.over(country_window.orderBy("days_since_signup"))
        )
    )


def top_spenders(daily_purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` users by purchase value per week and country.

    `daily_purchases` is the output of `aggregate_daily_purchases`. Spark applies the limit in each
    task before the shuffle, so few rows are shuffled even for a large country.
    """
    # The inner round removes floating-point error that could round an exact half the wrong way.
    total_spend = F.round(F.round(F.sum("purchase_value"), 8), 2)
    week_country_window = Window.partitionBy("week_start", "country")
    ranking_window = week_country_window.orderBy(desc("purchase_value"), "user_id")
    return (
        daily_purchases.groupBy(
            week_start("event_date").alias("week_start"), "country", "user_id"
        )
        .agg(F.sum("purchases").alias("purchases"), total_spend.alias("purchase_value"))
        .withColumn("place", row_number().over(ranking_window))
        .filter(col("place") <= top_n)
        .select(
            "week_start", "country", "place", "user_id", "purchases", "purchase_value"
        )
    )


def _compute_days_to_first_purchase(daily_purchases: DataFrame) -> DataFrame:
    """Compute each buyer's days from signup to first purchase, ignoring pre-signup purchases."""
    after_signup = daily_purchases.filter(col("days_since_signup") >= 0)
    return after_signup.groupBy("user_id", "country").agg(
        F.min("days_since_signup").alias("wait")
    )


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type
