"""Reconcile the stored layers against their input and against each other."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from eventstrata.functions.values import sum_or_zero
from eventstrata.jobs.lake import Lake
from eventstrata.operators.dedup import with_event_date
from eventstrata.sources.events import is_corrupt
from eventstrata.sources.table import DatedTable

_COUNT_COLUMNS = (
    "records",
    "quarantined",
    "superseded",
    "bronze_rows",
    "silver_rows",
    "gold_events",
)


def reconcile(
    records: DataFrame, lake: Lake, quarantine: DatedTable, zone: str = "UTC"
) -> DataFrame:
    """Reconcile a run's input record counts with the stored row counts, by date.

    `records` and `superseded` are computed only from the input and the other counts only from the
    stored tables, so a missing or duplicate row shows up as a date where
    `records != quarantined + superseded + bronze_rows`.
    """
    return combine_daily_totals(
        _count_input_records(with_event_date(records, zone)),
        aggregate_by_date(quarantine, quarantined=count("*")),
        aggregate_by_date(lake.bronze, bronze_rows=count("*")),
        aggregate_by_date(lake.silver, silver_rows=count("*")),
        aggregate_by_date(lake.country_daily, gold_events=F.sum("total_events")),
    ).select("event_date", *_COUNT_COLUMNS)


def count_stored_rows(lake: Lake, quarantine: DatedTable) -> DataFrame:
    """Count stored rows per layer and date. For the quarantine, count distinct lines."""
    layers = {
        "quarantine": quarantine.read()
        .select("event_date", "corrupt_record")
        .distinct(),
        "bronze": lake.bronze.read(),
        "silver": lake.silver.read(),
        "gold_activity": lake.country_daily.read(),
        "gold_days": lake.days_to_purchase.read(),
    }
    labeled_dfs = (
        df.select(lit(name).alias("layer"), "event_date") for name, df in layers.items()
    )
    combined_df = reduce(DataFrame.union, labeled_dfs)
    return combined_df.groupBy("layer", "event_date").agg(count("*").alias("row_count"))


def aggregate_by_date(table: DatedTable, **aggregations: Column) -> DataFrame:
    """Compute the named aggregations for each date of a stored table."""
    columns = (expr.alias(name) for name, expr in aggregations.items())
    return table.read().groupBy("event_date").agg(*columns)


def combine_daily_totals(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each metric by date (including null), defaulting to 0."""
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    metric_columns = combined_df.drop("event_date").columns
    return combined_df.groupBy("event_date").agg(
        *(sum_or_zero(name).alias(name) for name in metric_columns)
    )


def _count_input_records(records: DataFrame) -> DataFrame:
    """Count input and superseded records per event ID and date.

    Every valid record is superseded except one on the ID's latest date.
    """
    counts_by_id = records.groupBy(
        "event_id", "event_date", is_corrupt().alias("is_corrupt")
    ).agg(count("*").alias("records"))
    latest_date = F.max("event_date").over(Window.partitionBy("event_id", "is_corrupt"))
    retained_count = col("event_date").eqNullSafe(latest_date).cast("int")
    superseded_count = when(~col("is_corrupt"), col("records") - retained_count)
    return counts_by_id.select(
        "event_date", "records", superseded_count.alias("superseded")
    )
