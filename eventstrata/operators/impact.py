"""Read-only analysis of how deliveries affect the stored layers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from eventstrata.functions.dates import to_local_date
from eventstrata.functions.values import isin_null_safe, sum_or_zero
from eventstrata.operators.dedup import VERSION_ORDER, normalise_events
from eventstrata.operators.gold import GRAIN, aggregate_daily_metrics_from_bronze
from eventstrata.operators.merge import resolve_conflicts
from eventstrata.runtime import materialize
from eventstrata.sources.table import DatedTable, collect_distinct_dates

VALUE_TOLERANCE = 0.001

# Column prefix in a restatement report -> published metric column.
_METRIC_COLUMNS = {
    "events": "total_events",
    "value": "total_value",
    "purchases": "total_purchases",
    "users": "unique_users",
}


def estimate_merge_size(table: DatedTable, batch: DataFrame) -> DataFrame:
    """Summarize the incoming rows and the stored rows a merge would rewrite, per affected date."""
    batch_counts = materialize(
        batch.groupBy("event_date").agg(count("*").alias("batch_rows"))
    )
    stored = table.read(collect_distinct_dates(batch_counts)).select(
        "event_date", "value"
    )
    return (
        batch_counts.unionByName(stored, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            F.sum("batch_rows").alias("batch_rows"),
            count_if(isnull("batch_rows")).alias("stored_rows"),
            sum_or_zero("value").alias("stored_value"),
        )
    )


def build_change_log(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify how cleaning and upserting each delivered event would affect its latest stored row.

    The action is `insert`, `ignore` (the stored row is newer), `unchanged`, `move` (to another
    date) or `update`. A single shuffle by id finds the latest version on both sides.
    """
    version = struct(*VERSION_ORDER)
    old = col("old")
    combined = deliveries.select("event_id", version.alias("new")).unionByName(
        stored.select("event_id", version.alias("old")), allowMissingColumns=True
    )
    latest_versions = combined.groupBy("event_id").agg(
        F.max("new").alias("new"), F.max(old).alias("old")
    )
    batch = normalise_events(
        latest_versions.filter(isnotnull("new")).select("event_id", "new.*", old)
    )
    old_date = to_local_date(old.event_ts)
    action = (
        when(old.isNull(), "insert")
        .when(struct(old.event_ts, old.value) > struct("event_ts", "value"), "ignore")
        .when(old == version, "unchanged")
        .when(~old_date.eqNullSafe(col("event_date")), "move")
        .otherwise("update")
    )
    return batch.select(
        "event_id",
        action.alias("action"),
        old_date.alias("stored_event_date"),
        col("event_date").alias("batch_event_date"),
    )


def preview_restatement(
    batch: DataFrame, stored: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the published metrics that would change if a cleaned batch were merged by date.

    Only published dates present in the batch can change, so no other dates are aggregated.
    """
    batch = materialize(batch)
    before = stored.filter(isin_null_safe("event_date", collect_distinct_dates(batch)))
    after = resolve_conflicts(batch, before).filter(
        isin_null_safe("event_date", collect_distinct_dates(before))
    )
    return diff_daily_metrics(
        *(aggregate_daily_metrics_from_bronze(df, users) for df in (before, after))
    )


def build_revision_history(deliveries: DataFrame) -> DataFrame:
    """Track how each date's event count changed across deliveries.

    An event is counted on the date of its latest version so far. `added` counts the events a
    delivery adds to a date, and `withdrawn` those it moves to another date. `final_share` is the
    running `total_events` as a fraction of the date's final total.
    """
    valid_events = deliveries.filter(
        col("event_id").isNotNull() & col("event_ts").isNotNull()
    )
    # Reduce to one row per id and delivery date, no matter how often the event was re-sent.
    daily_versions = valid_events.groupBy("event_id", "batch_date").agg(
        F.max(to_local_date("event_ts")).alias("to")
    )
    prior_batches_window = (
        Window.partitionBy("event_id")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    date_window = Window.partitionBy("event_date")
    net_change = F.sum(col("added") - col("withdrawn"))
    return (
        daily_versions.withColumn("from", F.max("to").over(prior_batches_window))
        .filter(isnull("from") | (col("to") > col("from")))
        .select(
            "batch_date", posexplode(array("to", "from")).alias("leaves", "event_date")
        )
        .filter(col("event_date").isNotNull())
        .groupBy("event_date", "batch_date")
        .agg(
            F.sum(1 - col("leaves")).alias("added"), F.sum("leaves").alias("withdrawn")
        )
        .withColumn("total_events", net_change.over(date_window.orderBy("batch_date")))
        .withColumn(
            "final_share", try_divide("total_events", net_change.over(date_window))
        )
    )


def diff_daily_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the daily country metrics that differ, for dates already published in `before`.

    Metrics default to zero for a country that is missing from one side.
    """
    combined = before.withColumn("side", lit("before")).unionByName(
        after.withColumn("side", lit("after"))
    )
    metric_aggs = [
        sum_or_zero(when(col("side") == side, col(column))).alias(f"{name}_{side}")
        for name, column in _METRIC_COLUMNS.items()
        for side in ("before", "after")
    ]
    return (
        combined.groupBy(GRAIN)
        .agg(*metric_aggs, bool_or(col("side") == "before").alias("was_published"))
        .withColumn(
            "was_published",
            F.max("was_published").over(Window.partitionBy("event_date")),
        )
        .filter(col("was_published") & greatest(*map(_has_changed, _METRIC_COLUMNS)))
        .drop("was_published")
    )


def _has_changed(figure: str) -> Column:
    # Spark treats NaN as equal to itself and greater than any number, so NaN on both sides is
    # unchanged and NaN on only one side is a change.
    before = col(f"{figure}_before")
    after = col(f"{figure}_after")
    return (before != after) & (F.abs(after - before) > VALUE_TOLERANCE)
