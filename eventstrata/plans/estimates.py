"""Approximate queries that trade a small, bounded error for bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from eventstrata.operators import bloom, sketches
from eventstrata.operators.dedup import with_event_date
from eventstrata.plans.inputs import Inputs
from eventstrata.runtime import new_workspace_path


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct users per country."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_daily_users(inputs.history(), inputs.users())


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 7-day and 28-day users from stored daily sketches, after merging in deliveries."""
    inputs = Inputs(spark, data_dir)
    table = sketches.get_user_sketch_table(
        spark, new_workspace_path(spark, "user-sketches")
    )
    sketches.update_user_sketches(table, inputs.history())
    sketches.update_user_sketches(table, with_event_date(inputs.deliveries()))
    return sketches.estimate_rolling_users(table.read())


def approx_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase value per country."""
    return sketches.estimate_purchase_quantiles(Inputs(spark, data_dir).silver())


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user ids with an estimated 0.5% or more of rows, enough to skew joins and metrics."""
    return sketches.estimate_heavy_users(Inputs(spark, data_dir).stored_events())


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check delivered ids against a stored Bloom filter of historical ids.

    Ids that are not in the filter are definitely new and need no lookup.
    """
    inputs = Inputs(spark, data_dir)
    path = new_workspace_path(spark, "id-filter")
    bloom.write_id_filter(inputs.stored_events(), path)
    return bloom.probe_id_filter(inputs.deliveries(), bloom.read_id_filter(spark, path))
