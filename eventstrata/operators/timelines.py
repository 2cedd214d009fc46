"""Skew-aware as-of joins and next-row lookups over each key's time-ordered rows.

Windows are partitioned by key and slice. For the few keys with multiple slices, values that cross
a slice boundary are derived from one summary row per slice, so no task ever sorts all rows of a
hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lag, last, lead, lit, struct

from eventstrata.operators.skew import UNSPLIT_SLICE, with_slices


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Add `state` to each event: its key's latest row in `states` at or before the event time.

    `states` has `key`, `time_column` and value columns; a null timestamp marks an initial state.
    `state` is a struct of the timestamp and value columns, or null if no state applies yet.
    Timestamp ties go to the state with the greatest values. Events are never duplicated or dropped.
    """
    state_columns = [name for name in states.columns if name not in (key, time_column)]
    event_columns = [name for name in events.columns if name not in (key, time_column)]
    changes = states.select(
        key, time_column, struct(time_column, *state_columns).alias("state")
    )
    timeline = events.withColumn("is_event", lit(True)).unionByName(
        changes.withColumn("is_event", lit(False)), allowMissingColumns=True
    )
    timeline = with_slices(
        timeline, key, [time_column, "is_event", "state", *event_columns]
    )

    latest_state = last("state", ignorenulls=True)
    prior_slices_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_states = (
        timeline.filter(col("slice") != UNSPLIT_SLICE)
        .groupBy(key, "slice")
        .agg(F.max("state").alias("state"), bool_or("is_event").alias("has_events"))
        .withColumn("state", latest_state.over(prior_slices_window))
        .filter(col("has_events") & col("state").isNotNull())
        .drop("has_events")
    )
    # A state carried forward from an earlier slice has a null timestamp, so it sorts first.
    # State changes sort before events with the same timestamp.
    running_window = (
        Window.partitionBy(key, "slice")
        .orderBy(time_column, "is_event", "state")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(carried_states, allowMissingColumns=True)
        .withColumn("state", latest_state.over(running_window))
        .filter("is_event")
        .select(*events.columns, "state")
    )


def with_successor(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add `successor`: a struct of the next row's `order_by` columns, null for a key's last row.

    `order_by` must start with a timestamp; nulls sort first.
    """
    sliced = with_slices(df, key, order_by)
    sort_key = struct(*order_by)
    # Copy the first row of each slice into the previous slice, where it sorts last.
    boundary_rows = (
        sliced.filter(col("slice") != UNSPLIT_SLICE)
        .groupBy(key, "slice")
        .agg(F.min(sort_key).alias("first"))
        .withColumn(
            "slice", lag("slice").over(Window.partitionBy(key).orderBy("slice"))
        )
        .filter(col("slice").isNotNull())
        .select(key, "slice", "first.*", lit(True).alias("is_lent"))
    )
    slice_window = Window.partitionBy(key, "slice").orderBy(*order_by)
    return (
        sliced.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("successor", lead(sort_key).over(slice_window))
        .filter(col("is_lent").isNull())
        .select(*df.columns, "successor")
    )
