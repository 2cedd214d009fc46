"""Compact date partitions with many small files into the fewest files of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor

from eventstrata.operators.skew import join_dimension
from eventstrata.runtime import materialize, materialise
from eventstrata.sources.table import DatedTable, Dates, collect_distinct_dates

MAX_ROWS_PER_FILE = 1_000_000


def get_partition_stats(table: DatedTable) -> DataFrame:
    """Return each partition's non-empty file count, row count and total value (as a checksum)."""
    per_file = (
        table.read(positions=True)
        .groupBy("event_date", "_file")
        .agg(count("*").alias("rows"), F.sum("value").alias("value"))
    )
    return per_file.groupBy("event_date").agg(
        count("*").alias("files"),
        F.sum("rows").alias("row_count"),
        F.sum("value").alias("total_value"),
    )


def compact_and_report(
    table: DatedTable, max_rows: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Compact an event table and report each partition's totals and before/after file counts."""
    before = materialize(
        get_partition_stats(table).select("event_date", col("files").alias("before"))
    )
    compact(table, max_rows)
    after = get_partition_stats(table)
    return before.join(after, before.event_date.eqNullSafe(after.event_date)).select(
        after.event_date,
        col("before").alias("files_before"),
        col("files").alias("files_after"),
        "row_count",
        "total_value",
    )


def compact(table: DatedTable, max_rows: int = MAX_ROWS_PER_FILE) -> Dates:
    """Compact partitions into the fewest files of at most `max_rows`; return the dates rewritten.

    A row's index within its partition is its position in its file plus the row counts of the
    preceding files. This assigns rows to full output files without sorting a partition in a single
    task, and is deterministic across task retries.
    """
    date_window = Window.partitionBy("event_date")
    row_count = col("count")
    min_files = ceil(F.sum(row_count).over(date_window) / max_rows)
    is_compact = (count("*").over(date_window) == min_files) & (
        F.max(row_count).over(date_window) <= max_rows
    )
    files_to_compact = materialise(
        table.read(positions=True)
        .groupBy("event_date", "_file")
        .count()
        .withColumn(
            "_rows_before",
            F.sum(row_count).over(date_window.orderBy("_file")) - row_count,
        )
        .withColumn("is_compact", is_compact)
        .filter(~col("is_compact")),
        "scattered-files",
    )
    dates = collect_distinct_dates(files_to_compact)
    if dates:
        df = table.read_evolved(dates, positions=True)
        repartitioned = (
            join_dimension(
                df, files_to_compact.select("_file", "_rows_before"), "_file"
            )
            .repartition(
                "event_date", floor((col("_rows_before") + col("_row")) / max_rows)
            )
            .drop("_file", "_row", "_rows_before")
        )
        table.replace(repartitioned, grouped=True, maxRecordsPerFile=max_rows)
    return dates
