"""User activity and retention reports.

The reports build on `user_days`, which is partially aggregated before the first shuffle and has at
most one row per user and date. This avoids skew in subsequent joins and windows by user, even for
the most active users.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    floor,
    grouping,
    grouping_id,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from eventstrata.functions.dates import week_start
from eventstrata.functions.values import is_non_empty, is_purchase, sum_or_zero
from eventstrata.operators.enrich import enrich_user_days

ROLLING_WINDOW_DAYS = (1, 7, 28)


def filter_user_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null timestamp and a non-empty `user_id`."""
    return events.filter(col("event_ts").isNotNull() & is_non_empty("user_id"))


def user_days(bronze: DataFrame) -> DataFrame:
    """Aggregate events to one row per user and date. Spark prunes any unused aggregates."""
    dated_events = bronze.filter(col("event_date").isNotNull())
    return dated_events.groupBy("user_id", "event_date").agg(
        count("*").alias("row_count"),
        count("event_id").alias("total_events"),
        sum_or_zero("value").alias("total_value"),
        count_if(is_purchase()).alias("purchases"),
        sum_or_zero(when(is_purchase(), col("value"))).alias("purchase_value"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.max(when(is_purchase(), col("event_ts"))).alias("last_purchase_ts"),
    )


def lifetime_summary(daily_activity: DataFrame) -> DataFrame:
    """Summarise each user's activity, purchases and longest streak of consecutive active days."""
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    is_consecutive = datediff(
        "event_date", lag("event_date").over(user_window)
    ).eqNullSafe(1)
    streak_start = F.max(when(~col("follows_on"), col("event_date"))).over(user_window)
    return (
        daily_activity.withColumn("follows_on", is_consecutive)
        .withColumn("streak", datediff("event_date", streak_start) + 1)
        .groupBy("user_id")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("row_count").alias("event_count"),
            count("*").alias("active_days"),
            F.max("streak").cast("long").alias("longest_streak"),
            *_sum_columns("purchases", "purchase_value"),
            F.max("last_purchase_ts").alias("last_purchase_ts"),
        )
    )


def weekly_rollup(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate activity metrics by week and country, with all subtotals.

    Each user has one country, so user counts are additive across countries. Across weeks a user is
    counted in their first week only, so plain sums give exact distinct counts at every grain.
    """
    metrics = ("total_events", "total_value", "total_purchases")
    first_week = F.min("week_start").over(Window.partitionBy("user_id"))
    weekly_activity = (
        enrich_user_days(
            user_days(bronze.withColumn("event_date", week_start("event_date"))), users
        )
        .withColumnsRenamed(
            {"event_date": "week_start", "purchases": "total_purchases"}
        )
        .withColumn("newcomer", when(col("week_start") == first_week, col("user_id")))
    )
    grain = lit(["week_country", "week", "country", "total"])[grouping_id().cast("int")]
    is_all_weeks = grouping("week_start") == 1
    unique_users = when(is_all_weeks, count("newcomer")).otherwise(count("user_id"))
    return (
        weekly_activity.cube("week_start", "country")
        .agg(
            grain.alias("grain"),
            *_sum_columns(*metrics),
            unique_users.alias("unique_users"),
        )
        .select("grain", "week_start", "country", *metrics, "unique_users")
    )


def count_rolling_active_users(daily_activity: DataFrame) -> DataFrame:
    """Count exact distinct users per country over the 1, 7 and 28 days ending on each active date.

    Each visit emits +1 on its date and -1 when the window expires or the user next visits,
    whichever is first. Cumulative sums of these deltas replace a distinct count per window.
    """
    next_visit = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    weight = col("user_id").isNotNull().cast("int")
    count_cols = {days: f"users_{days}d" for days in ROLLING_WINDOW_DAYS}

    def build_delta(day: Column, is_visit: bool, deltas: dict[int, Column]) -> Column:
        fields = (
            deltas.get(days, lit(0)).alias(name) for days, name in count_cols.items()
        )
        return struct(day.alias("event_date"), lit(is_visit).alias("is_visit"), *fields)

    increment = build_delta(col("event_date"), True, dict.fromkeys(count_cols, weight))
    decrements = (
        build_delta(
            least(date_add("event_date", days), "next_visit"), False, {days: -weight}
        )
        for days in count_cols
    )
    cumulative_window = Window.partitionBy("country").orderBy("event_date")
    return (
        daily_activity.withColumn("next_visit", next_visit)
        .select("country", inline(array(increment, *decrements)))
        .groupBy("event_date", "country")
        .agg(*_sum_columns(*count_cols.values()), bool_or("is_visit").alias("has_rows"))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_cols.values()}
        )
        .filter("has_rows")
        .drop("has_rows")
        .withColumn("stickiness", try_divide("users_1d", "users_28d"))
    )


def weekly_growth(bronze: DataFrame) -> DataFrame:
    """Count each week's new, retained and returned users, and those lapsed since the prior week."""
    week = col("week_start")
    user_window = Window.partitionBy("user_id").orderBy(week)
    prev_active_week = lag(week).over(user_window)
    status = (
        when(prev_active_week.isNull(), "new")
        .when(datediff(week, prev_active_week) == 7, "retained")
        .otherwise("returned")
    )
    # Mark each active user as expected in the following week, to derive the lapsed count.
    status_by_week = create_map(week, "status", date_add(week, 7), lit("expected"))

    def count_users(*statuses: str) -> Column:
        return count_if(col("status").isin(*statuses))

    active_statuses = ("new", "retained", "returned")
    return (
        filter_user_events(bronze)
        .select("user_id", week_start("event_date").alias("week_start"))
        .distinct()
        .withColumn("status", status)
        .select(explode(status_by_week).alias("week_start", "status"))
        .groupBy("week_start")
        .agg(
            count_users(*active_statuses).alias("active_users"),
            *(count_users(name).alias(f"{name}_users") for name in active_statuses),
            (count_users("expected") - count_users("retained")).alias("lapsed_users"),
        )
        .filter(col("active_users") > 0)
    )


def cohort_retention(daily_activity: DataFrame, users: DataFrame) -> DataFrame:
    """Compute retention and cumulative purchase value per user by signup week and age in weeks.

    `daily_activity` is the output of `enrich_user_days`; `users` provides the cohort sizes.
    """
    cohort = week_start("signup_date").alias("cohort_week")
    age_weeks = floor(col("days_since_signup") / 7).cast("int").alias("age_weeks")
    cohort_sizes = users.groupBy(cohort).agg(count("*").alias("cohort_users"))
    cumulative_window = Window.partitionBy("cohort_week").orderBy("age_weeks")
    return (
        daily_activity.filter(col("days_since_signup") >= 0)
        .groupBy(cohort, age_weeks)
        .agg(
            count_distinct("user_id").alias("active_users"),
            *_sum_columns("purchase_value"),
        )
        .join(cohort_sizes, "cohort_week")
        .select(
            "cohort_week",
            "age_weeks",
            "cohort_users",
            "active_users",
            (col("active_users") / col("cohort_users")).alias("retention"),
            "purchase_value",
            (
                F.sum("purchase_value").over(cumulative_window) / col("cohort_users")
            ).alias("value_per_user"),
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
