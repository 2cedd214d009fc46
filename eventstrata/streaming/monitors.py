"""Streaming data quality and traffic metrics for the event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    TimestampType,
)

from eventstrata.functions.dates import to_local_date
from eventstrata.operators.dedup import normalise_events
from eventstrata.operators.quality import compute_delivery_quality
from eventstrata.runtime import materialize
from eventstrata.schemas import build_schema
from eventstrata.sources.events import REJECTION_REASONS
from eventstrata.sources.table import (
    DatedTable,
    collect_distinct_dates,
    build_date_filter,
    repartition_by_date,
)
from eventstrata.streaming.runner import BatchLog, StreamingJob

_QUALITY_SCHEMA = build_schema(
    batch_date=DateType(),
    records=LongType(),
    **dict.fromkeys(REJECTION_REASONS, LongType()),
    alert=BooleanType(),
)

_TRAFFIC_SCHEMA = build_schema(
    window_start=TimestampType(),
    event_type=StringType(),
    row_count=LongType(),
    total_value=DoubleType(),
    event_date=DateType(),
)


def get_quality_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the `quality_stream` log at `path`. Its latest entry holds the current counts."""
    return BatchLog(spark, path, _QUALITY_SCHEMA)


def quality_stream(
    records: DataFrame, quality_log: BatchLog, checkpoint: str
) -> StreamingJob:
    """After each micro-batch, write record counts, rejection counts and alerts by delivery date."""

    def write_counts(counts: DataFrame, batch_id: int) -> None:
        quality_log.write(batch_id, counts)

    # The state is one row per delivery date, to which each task adds its own partial counts.
    return StreamingJob(
        compute_delivery_quality(records), write_counts, checkpoint, "complete", 1
    )


def get_traffic_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the `traffic_stream` output table at `path`, partitioned by window start date."""
    return DatedTable(spark, path, _TRAFFIC_SCHEMA)


def traffic_stream(
    events: DataFrame,
    table: DatedTable,
    checkpoint: str,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingJob:
    """Incrementally update the row count and total value per sliding window and event type.

    The table is the only state, so inactive event types and windows add no overhead. Each date
    partition stores the ID of the last micro-batch applied to it, so a retried batch can skip it.
    """
    table_with_batch_id = table.declaring(StructField("micro_batch", LongType()))
    window_start = window("event_ts", length, slide)["start"].alias("window_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(
            normalise_events(batch_df)
            .groupBy(window_start, "event_type")
            .agg(count("*").alias("row_count"), F.sum("value").alias("total_value"))
            .withColumn("event_date", to_local_date("window_start"))
        )
        dates = collect_distinct_dates(batch_totals)
        dates -= collect_distinct_dates(
            table_with_batch_id.read(dates).filter(col("micro_batch") == batch_id)
        )
        combined_df = batch_totals.filter(build_date_filter(dates)).unionByName(
            table.read(dates)
        )
        totals = (
            repartition_by_date(combined_df)
            .groupBy("event_date", "window_start", "event_type")
            .agg(*(F.sum(name).alias(name) for name in ("row_count", "total_value")))
        )
        table.replace(
            totals.withColumn("micro_batch", lit(batch_id).cast("long")), grouped=True
        )

    return StreamingJob(events, process_batch, checkpoint)
