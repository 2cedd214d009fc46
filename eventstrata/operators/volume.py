"""Detect spikes and drops in daily event volume per country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    stddev_samp,
    unix_date,
    when,
)

from eventstrata.operators.gold import GRAIN
from eventstrata.sources.table import collect_distinct_dates


def daily_volume(user_days: DataFrame) -> DataFrame:
    """Sum `total_events` per day and country from enriched user-day rows."""
    return user_days.groupBy(GRAIN).agg(F.sum("total_events").alias("total_events"))


def fill_missing_dates(volume: DataFrame) -> DataFrame:
    """Zero-fill `volume` so that every country has a row for each date present in the data."""
    dates = lit(sorted(collect_distinct_dates(volume))).cast("array<date>")
    country_dates = (
        volume.select("country").distinct().withColumn("event_date", explode(dates))
    )
    zero_counts = country_dates.withColumn("total_events", lit(0))
    return daily_volume(zero_counts.unionByName(volume.select(zero_counts.columns)))


def detect_volume_anomalies(
    volume: DataFrame, baseline_days: int = 14, z_threshold: int = 3
) -> DataFrame:
    """Classify each country's daily volume against the preceding `baseline_days`.

    `volume` has `total_events` per day and country, like the gold activity table. A day is
    evaluated only if it and all its baseline days have data for at least one country; countries
    missing on such a day count as 0 events. A day more than `z_threshold` sample standard
    deviations from the mean is a `spike` or `drop`.
    """
    baseline_window = (
        Window.partitionBy("country")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    # Use integer arithmetic for the z-score test, so that a day exactly at the threshold is normal.
    n = baseline_days
    event_count = col("total_events").cast("decimal(15,0)")
    baseline_sum = F.sum(event_count).over(baseline_window)
    scaled_deviation = n * event_count - baseline_sum
    scaled_variance = (
        n * F.sum(event_count * event_count).over(baseline_window)
        - baseline_sum * baseline_sum
    )
    classification = (
        when(
            (n - 1) * scaled_deviation * scaled_deviation
            <= z_threshold**2 * n * scaled_variance,
            "normal",
        )
        .when(scaled_deviation > 0, "spike")
        .otherwise("drop")
    )
    return (
        fill_missing_dates(volume)
        .withColumns(
            {
                "baseline_mean": avg("total_events").over(baseline_window),
                "baseline_sd": stddev_samp("total_events").over(baseline_window),
                "verdict": classification,
                "is_judged": count("*").over(baseline_window) == n,
            }
        )
        .filter("is_judged")
        .drop("is_judged")
    )
