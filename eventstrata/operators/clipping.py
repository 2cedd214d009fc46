"""Estimate each country's typical purchase value using iterative sigma clipping."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventstrata.functions.values import is_finite
from eventstrata.operators.skew import join_dimension
from eventstrata.runtime import materialise, sent_by_value
from eventstrata.schemas import PURCHASE

SIGMA_THRESHOLD = 3

# A country with at most this many distinct values is clipped within one task.
MAX_VALUES_PER_TASK = 1_000_000

_RESULT_SCHEMA = (
    "country string, purchases bigint, kept bigint, "
    "kept_mean double, kept_min double, kept_max double, rounds int"
)


def clip_purchase_values(
    silver: DataFrame, max_values: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Sigma-clip purchase values until convergence and summarise the inliers per country.

    Each iteration removes values more than three sample standard deviations from the current mean;
    `rounds` counts the iterations that removed any. Purchases are pre-aggregated to a count per
    distinct value. Countries with more than `max_values` of these need a Spark job per iteration.
    """
    purchases = silver.where((col("event_type") == PURCHASE) & is_finite("value"))
    histogram = materialise(
        purchases.groupBy("country", "value").count(), "purchase-values"
    )
    large_countries = (
        histogram.groupBy("country").count().where(col("count") > max_values)
    )
    if large_countries.isEmpty():
        return histogram.groupBy("country").applyInPandas(_clip_in_task, _RESULT_SCHEMA)
    small_countries = histogram.join(large_countries, "country", "anti").groupBy(
        "country"
    )
    return small_countries.applyInPandas(_clip_in_task, _RESULT_SCHEMA).unionByName(
        _clip_distributed(histogram.join(large_countries, "country", "semi"))
    )


def _is_outlier(value, mean, count, sum_squares):
    """The rule for arrays and columns alike, squared so that a value exactly at the limit stays."""
    return (value - mean) * (value - mean) * (
        count - 1
    ) > SIGMA_THRESHOLD**2 * sum_squares


@sent_by_value
def _clip_in_task(histogram: pd.DataFrame) -> pd.DataFrame:
    histogram = histogram.sort_values("value")
    values = histogram["value"].to_numpy()
    counts = histogram["count"].to_numpy()
    purchases, rounds = counts.sum(), 0
    while True:
        mean = np.average(values, weights=counts)
        outliers = _is_outlier(
            values, mean, counts.sum(), counts @ (values - mean) ** 2
        )
        if not outliers.any():
            break
        values = values[~outliers]
        counts = counts[~outliers]
        rounds = rounds + 1
    country = histogram["country"].iat[0]
    return pd.DataFrame(
        [(country, purchases, counts.sum(), mean, values[0], values[-1], rounds)]
    )


def _clip_distributed(histogram: DataFrame) -> DataFrame:
    """Sigma-clip across tasks, tracking only each country's range since inliers are contiguous."""
    value, count = col("value"), col("count")

    def compute_stats(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("country", *keys).agg(
            F.sum(count).alias("kept"),
            (F.sum(count * value) / F.sum(count)).alias("kept_mean"),
            F.min(value).alias("kept_min"),
            F.max(value).alias("kept_max"),
        )

    def filter_in_range(ranges: DataFrame) -> DataFrame:
        in_range = value.between(col("kept_min"), col("kept_max"))
        return join_dimension(histogram, ranges, "country").where(in_range)

    initial = compute_stats(histogram).withColumns(
        {"purchases": col("kept"), "rounds": lit(0)}
    )
    active = materialise(initial, "clipping")
    converged = []
    while not active.isEmpty():
        sum_squares = F.sum(count * (value - col("kept_mean")) ** 2).alias("squares")
        stats = materialise(
            filter_in_range(active).groupBy(active.columns).agg(sum_squares), "clipping"
        )
        is_outlier = _is_outlier(value, col("kept_mean"), col("kept"), col("squares"))
        inliers = (
            filter_in_range(stats)
            .where(~is_outlier)
            .withColumnRenamed("kept", "before")
        )
        updated = materialise(
            compute_stats(inliers, "purchases", "rounds", "before"), "clipping"
        )
        was_clipped = col("kept") < col("before")
        converged.append(updated.where(~was_clipped).drop("before"))
        active = (
            updated.where(was_clipped)
            .withColumn("rounds", col("rounds") + 1)
            .drop("before")
        )
    return reduce(DataFrame.unionByName, converged)
