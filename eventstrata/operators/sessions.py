"""Sessionization and burst detection for user events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from eventstrata.functions.dates import (
    MICROS_PER_SECOND,
    MINUTE,
    time_bucket,
    is_within_seconds,
)
from eventstrata.functions.values import is_purchase, sum_or_zero
from eventstrata.operators.engagement import filter_user_events

SESSION_GAP_SECONDS = 30 * MINUTE

SESSION_METRIC_COLUMNS = ("event_count", "purchases", "purchase_value")

_SPANS_PER_BLOCK = 10


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return each user's sessions, numbered in time order. A gap over `gap_seconds` ends one."""
    session_number = row_number().over(
        Window.partitionBy("user_id").orderBy("session_start")
    )
    return merge_partial_sessions(
        build_partial_sessions(events, gap_seconds), gap_seconds
    ).select(
        "user_id",
        session_number.alias("session_number"),
        "session_start",
        "session_end",
        *SESSION_METRIC_COLUMNS,
    )


def build_partial_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate events to one row per user and tumbling window of `gap_seconds`.

    Events in the same window always belong to the same session. Map-side aggregation bounds a
    user's row count by the length of the history, regardless of how many events they have.
    """
    return (
        filter_user_events(events)
        .groupBy("user_id", time_bucket("event_ts", gap_seconds).alias("span"))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            count("*").alias("event_count"),
            count_if(is_purchase()).alias("purchases"),
            sum_or_zero(when(is_purchase(), col("value"))).alias("purchase_value"),
        )
        .drop("span")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    *extra_keys: str
) -> DataFrame:
    """Merge partial sessions that overlap or are within the gap, per user and `extra_keys`."""
    keys = ["user_id", *extra_keys]
    time_window = Window.partitionBy(keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = ~is_within_seconds(
        gap_seconds, max_previous_end, "session_start"
    ).eqNullSafe(True)
    return (
        partial_sessions.withColumn(
            "opened_at", when(is_new_session, col("session_start"))
        )
        .withColumn("session_start", F.max("opened_at").over(time_window))
        .groupBy(*keys, "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in SESSION_METRIC_COLUMNS),
        )
    )


def detect_bursts(
    events: DataFrame, window_seconds: int = MINUTE, min_events: int = 10
) -> DataFrame:
    """Find each user's busiest sliding window, `flagged` if it has at least `min_events` events.

    Per-timestamp counts are partitioned into blocks a few windows long, each overlapping the next
    by `window_seconds`, so even a short burst is spread across tasks. A window's count is the
    difference of two running sums. This takes linear time, whereas a sliding frame would recompute
    the sum for every window.
    """
    block_seconds = _SPANS_PER_BLOCK * window_seconds
    event_block = time_bucket("event_ts", block_seconds)
    first_block = floor((unix_seconds("event_ts") - window_seconds) / block_seconds)
    block_window = Window.partitionBy("user_id", "block").orderBy(
        unix_micros("event_ts")
    )
    count_through_end, count_before_start = (
        F.sum("count").over(
            block_window.rangeBetween(Window.unboundedPreceding, offset_micros)
        )
        for offset_micros in (window_seconds * MICROS_PER_SECOND - 1, -1)
    )
    timestamp_counts = filter_user_events(events).groupBy("user_id", "event_ts").count()
    window_counts = (
        timestamp_counts.withColumn(
            "block", explode(sequence(first_block, event_block))
        )
        .withColumn("events", count_through_end - coalesce(count_before_start, lit(0)))
        .filter(col("block") == event_block)
    )
    peak = F.min(struct((-col("events")).alias("negated"), "event_ts"))
    return window_counts.groupBy("user_id").agg(
        F.sum("count").alias("event_count"),
        F.max("events").alias("peak_events"),
        peak["event_ts"].alias("peak_start"),
        (F.max("events") >= min_events).alias("flagged"),
    )
