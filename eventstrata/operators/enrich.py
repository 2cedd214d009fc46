"""Enrich bronze events with user attributes to build the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, struct

from eventstrata.functions.values import quoted_col, country_or_unknown, is_purchase
from eventstrata.operators.skew import join_dimension
from eventstrata.schemas import SILVER_SCHEMA, USER_PROVENANCE_COLUMNS


def enrich(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Build silver rows from bronze rows with a non-null date; `users` must have one row per user.

    Any extra event or user columns are appended after the silver schema's columns.
    """
    dated_events = bronze.filter(col("event_date").isNotNull())
    enriched = _add_derived_columns(
        join_dimension(dated_events, users.drop(*USER_PROVENANCE_COLUMNS), "user_id")
    )
    extra_cols = [
        quoted_col(name) for name in enriched.columns if name not in SILVER_SCHEMA.names
    ]
    return enriched.withColumn("is_purchase", is_purchase()).select(
        *SILVER_SCHEMA.names, *extra_cols
    )


def enrich_user_days(daily_activity: DataFrame, users: DataFrame) -> DataFrame:
    """Add the silver user columns to rows already aggregated by user and date.

    Each user has at most one row per date, so the join needs no skew handling.
    """
    return _add_derived_columns(
        daily_activity.join(users.drop(*USER_PROVENANCE_COLUMNS), "user_id", "left")
    )


def user_changes(silver: DataFrame, users: DataFrame) -> DataFrame:
    """Return old and new values for silver rows whose country or signup date differs in `users`."""
    renames = {
        name: f"old_{name}" for name in ("country", "signup_date", "days_since_signup")
    }
    comparison = enrich(
        silver.select(SILVER_SCHEMA.names).withColumnsRenamed(renames), users
    )
    is_unchanged = struct("country", "signup_date") == struct(
        "old_country", "old_signup_date"
    )
    return comparison.filter(~is_unchanged).select(
        "event_id",
        "event_ts",
        "user_id",
        "old_country",
        col("country").alias("new_country"),
        "old_days_since_signup",
        col("days_since_signup").alias("new_days_since_signup"),
        "event_date",
    )


def refresh_user_columns(silver: DataFrame, users: DataFrame) -> DataFrame:
    """Replace the user columns in `silver` with the values from `users`."""
    return enrich(
        silver.drop(*users.drop("user_id", *USER_PROVENANCE_COLUMNS).columns), users
    )


def _add_derived_columns(joined: DataFrame) -> DataFrame:
    return joined.withColumns(
        {
            "country": country_or_unknown(),
            "days_since_signup": datediff("event_date", "signup_date"),
        }
    )
