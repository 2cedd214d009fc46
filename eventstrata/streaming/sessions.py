"""Streaming sessionization that supports arbitrarily late events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, TimestampType

from eventstrata.functions.dates import to_local_date
from eventstrata.operators.dedup import normalise_events
from eventstrata.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_partial_sessions,
    build_partial_sessions,
)
from eventstrata.schemas import build_schema
from eventstrata.sources.table import DatedTable, collect_distinct_dates
from eventstrata.streaming.runner import BatchLog, StreamingJob

_DAILY_SESSION_SCHEMA = build_schema(
    user_id=StringType(),
    session_start=TimestampType(),
    session_end=TimestampType(),
    event_count=LongType(),
    purchases=LongType(),
    purchase_value=DoubleType(),
    micro_batch=LongType(),
    event_date=DateType(),
)


class SessionTracker:
    """Extends and merges stored sessions as events arrive.

    Each micro-batch logs only its own partial sessions, which are merged on read. The log is a
    ring buffer of `fold_every` slots, compacted into `table` each time it fills up. Sessions in
    `table` are split at midnight, so compaction rewrites only the date partitions present in the
    log. Each partition stores the ID of the last micro-batch it includes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        idle_seconds: int = SESSION_GAP_SECONDS,
        fold_every: int = 256,
    ) -> None:
        self.table = DatedTable(spark, f"{root}/sessions", _DAILY_SESSION_SCHEMA)
        self._recent = BatchLog(spark, f"{root}/recent", _DAILY_SESSION_SCHEMA)
        self._checkpoint = f"{root}/checkpoint"
        self._idle_seconds = idle_seconds
        self._fold_every = fold_every

    def job(self, events: DataFrame) -> StreamingJob:
        """Build the streaming job. `fold_every` must not change after the first run."""
        return StreamingJob(events, self.absorb, self._checkpoint)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log a micro-batch's partial sessions and compact the log if it is full."""
        batch_metadata = {"micro_batch": lit(batch_id).cast("long")}
        partial_sessions = build_partial_sessions(
            normalise_events(batch_df), self._idle_seconds
        ).withColumns(batch_metadata)
        slot = batch_id % self._fold_every
        self._recent.write(
            slot,
            partial_sessions.withColumn("event_date", to_local_date("session_start")),
        )
        if slot == self._fold_every - 1:
            uncompacted_df = self._unfolded()
            combined_df = uncompacted_df.unionByName(
                self.table.read(collect_distinct_dates(uncompacted_df))
            )
            merged_df = merge_partial_sessions(
                combined_df, self._idle_seconds, "event_date"
            )
            self.table.replace(merged_df.withColumns(batch_metadata))

    def sessions(self) -> DataFrame:
        """Return all sessions, including open ones, merged across date boundaries."""
        return merge_partial_sessions(
            self.table.read().unionByName(self._unfolded()), self._idle_seconds
        )

    def _unfolded(self) -> DataFrame:
        """Return logged partial sessions not yet compacted into their partition of `table`."""
        logged_df = self._recent.read_all()
        stored_df = self.table.read(collect_distinct_dates(logged_df))
        # Safe to broadcast: there is only one row per date.
        last_batch_ids = broadcast(
            stored_df.groupBy("event_date").agg(F.max("micro_batch").alias("last"))
        )
        is_new = col("micro_batch") > coalesce("last", lit(-1))
        return (
            logged_df.join(last_batch_ids, "event_date", "left")
            .filter(is_new)
            .drop("last")
        )
