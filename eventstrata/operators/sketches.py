"""Bounded-memory approximations of metrics whose exact computation would shuffle every user."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import BinaryType, DateType

from eventstrata.operators.engagement import user_days
from eventstrata.operators.enrich import enrich, enrich_user_days
from eventstrata.operators.gold import GRAIN
from eventstrata.operators.sizes import fits_broadcast
from eventstrata.runtime import materialize, setting
from eventstrata.schemas import PURCHASE, build_schema
from eventstrata.sources.table import (
    DatedTable,
    collect_distinct_dates,
    repartition_by_date,
)

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
HLL_BITS = 14

# By default, a task falls back to sort-based aggregation above 128 groups. With the raised
# threshold, a task's sketches take up to 64 MB.
_AGG_FALLBACK_THRESHOLD_SETTING = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
_SKETCHES_PER_TASK = 4096

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# The frequent-items sketch has an error of at most 3.5 / TRACKED_IDS of the total row count.
TRACKED_IDS = 10_000

# Task-level sketches are first merged in this many groups, so that no task merges them all.
_MERGE_GROUPS = 256

_USER_SKETCH_SCHEMA = build_schema(event_date=DateType(), users=BinaryType())


def user_sketch() -> Column:
    """Aggregate a group's non-null user ids into a HyperLogLog sketch."""
    # The sketch ignores empty strings, so add a prefix to count the empty id too.
    return hll_sketch_agg(concat(lit("u"), "user_id"), HLL_BITS)


def estimate_daily_users(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Return exact event counts and approximate distinct users per day and country.

    If `users` can be broadcast, only sketches are shuffled. Otherwise, one row per user and day is
    shuffled.
    """
    if fits_broadcast(users):
        enriched = enrich(bronze, users).withColumn(
            "total_events", isnotnull("event_id").cast("int")
        )
    else:
        enriched = enrich_user_days(user_days(bronze), users)
    estimates = enriched.groupBy(GRAIN).agg(
        F.sum("total_events").alias("total_events"),
        hll_sketch_estimate(user_sketch()).alias("approx_users"),
    )
    return _materialize_sketches(estimates)


def get_user_sketch_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the table at `path` that stores one user sketch per date."""
    return DatedTable(spark, path, _USER_SKETCH_SCHEMA)


def update_user_sketches(sketch_table: DatedTable, events: DataFrame) -> None:
    """Idempotently merge user ids into the stored daily sketches, skipping events with no date."""
    dated_events = events.filter(col("event_date").isNotNull())
    new_sketches = _materialize_sketches(
        dated_events.groupBy("event_date").agg(user_sketch().alias("users"))
    )
    combined = new_sketches.unionByName(
        sketch_table.read(collect_distinct_dates(new_sketches))
    )
    merged = (
        repartition_by_date(combined).groupBy("event_date").agg(hll_union_agg("users"))
    )
    sketch_table.replace(merged.toDF(*_USER_SKETCH_SCHEMA.names), grouped=True)


def estimate_rolling_users(
    sketches: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct users in rolling windows ending on each date, using only daily sketches."""
    age = col("age")

    def estimate_users_within(days: int) -> Column:
        return hll_sketch_estimate(hll_union_agg(when(age < days, col("users"))))

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("event_date", age).alias("event_date"))
        .agg(
            F.min(age).alias("age"),
            *(estimate_users_within(n).alias(f"users_{n}d") for n in window_days),
        )
        .filter(age == 0)
        .drop("age")
    )


def estimate_purchase_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the purchase count and approximate purchase value percentiles per country."""
    quantiles = percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        silver.filter((col("event_type") == PURCHASE) & ~isnan("value"))
        .groupBy("country")
        .agg(
            count("*").alias("purchases"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_heavy_users(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters: user ids with at least `min_share` of the rows that have a non-null id.

    Runs in a single pass with no false negatives. Ids that miss the threshold by less than twice
    the sketch's error may be returned as false positives.
    """
    error = 3.5 / TRACKED_IDS
    if min_share <= 2 * error:
        raise ValueError(f"a share of {min_share} is within the error of the sketch")
    max_candidates = math.ceil(1 / (min_share - 2 * error))
    partial_sketches = (
        events.select("user_id", (spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .filter(col("user_id").isNotNull())
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {TRACKED_IDS})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_IDS})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {min(max_candidates, TRACKED_IDS)})")
    counts = merged.select(inline(top_k).alias("user_id", "approx_rows"), "total_rows")
    return counts.filter(col("approx_rows") >= (min_share - error) * col("total_rows"))


def _materialize_sketches(aggregated: DataFrame) -> DataFrame:
    """Materialize a `user_sketch` aggregation with a raised sort-based fallback threshold."""
    with setting(
        aggregated.sparkSession, _AGG_FALLBACK_THRESHOLD_SETTING, _SKETCHES_PER_TASK
    ):
        return materialize(aggregated)
