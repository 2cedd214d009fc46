"""Route late events to a side table instead of dropping them as a Spark watermark would."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, isnull, lit, when
from pyspark.sql.types import DateType, TimestampType

from eventstrata.functions.dates import add_duration
from eventstrata.runtime import run_concurrently
from eventstrata.schemas import DELIVERED_EVENT_SCHEMA, build_schema
from eventstrata.streaming.runner import BatchLog, StreamingJob

_ROUTED_EVENT_SCHEMA = build_schema(*DELIVERED_EVENT_SCHEMA, cutoff=TimestampType())
_WATERMARK_SCHEMA = build_schema(
    batch_date=DateType(), peak=TimestampType(), cutoff=TimestampType()
)


class LateEventRouter:
    """Splits a stream of deliveries, which arrive in `batch_date` order, into two tables.

    A delivery's cutoff is the maximum event time of all earlier deliveries minus
    `allowed_lateness`. Rows before the cutoff or with a null timestamp go to `side` for the batch
    merge; the rest go to `main`. Cutoffs are computed per delivery, so routing doesn't depend on
    how deliveries are combined into or split across micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowed_lateness: timedelta = timedelta(hours=48),
    ) -> None:
        self.main = BatchLog(spark, f"{root}/main", _ROUTED_EVENT_SCHEMA)
        self.side = BatchLog(spark, f"{root}/side", _ROUTED_EVENT_SCHEMA)
        self._peaks = BatchLog(spark, f"{root}/peaks", _WATERMARK_SCHEMA)
        self._checkpoint = f"{root}/checkpoint"
        self._allowed_delay = allowed_lateness

    def job(self, deliveries_df: DataFrame) -> StreamingJob:
        """Build the streaming job."""
        return StreamingJob(deliveries_df, self.route, self._checkpoint)

    def route(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        # One row per delivery date: small enough for an unpartitioned window and a broadcast join.
        preceding_window = Window.orderBy("batch_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        watermarks_df = (
            batch_df.select("batch_date", col("event_ts").alias("peak"))
            .unionByName(self._peaks.read(batch_id - 1).drop("cutoff"))
            .groupBy("batch_date")
            .agg(F.max("peak").alias("peak"))
            .withColumn(
                "cutoff",
                add_duration(
                    F.max("peak").over(preceding_window), -self._allowed_delay
                ),
            )
        )
        self._peaks.write(batch_id, watermarks_df)
        joined_df = batch_df.join(
            broadcast(self._peaks.read(batch_id)), "batch_date", "left"
        )
        is_late_or_undated = isnull("event_ts") | (
            col("event_ts") < col("cutoff")
        ).eqNullSafe(True)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.main.write(batch_id, joined_df.filter(~is_late_or_undated)),
            lambda: self.side.write(batch_id, joined_df.filter(is_late_or_undated)),
        )

    def summary(self) -> DataFrame:
        """Return each delivery's cutoff and its counts of stored accepted, late and undated rows."""
        accepted_df = self.main.read_all().withColumn("route", lit("accepted"))
        side_df = self.side.read_all().withColumn(
            "route", when(isnull("event_ts"), "undated").otherwise("late")
        )
        counts = (
            count_if(col("route") == route).alias(f"{route}_rows")
            for route in ("accepted", "late", "undated")
        )
        return (
            accepted_df.unionByName(side_df)
            .groupBy("batch_date", "cutoff")
            .agg(*counts)
        )
