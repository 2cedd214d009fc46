"""Delete rows from every layer of a lake, rewriting only the affected date partitions.

Layers are updated from gold down to bronze. If a job is interrupted, the rows still to be deleted
remain visible in the upstream layer, so rerunning the job completes the deletion.
"""

from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from eventstrata.jobs.lake import Lake
from eventstrata.operators.quarantine import line_digest, find_lines_with_user_ids
from eventstrata.operators.sizes import fits_broadcast
from eventstrata.operators.skew import join_dimension
from eventstrata.runtime import materialise, run_concurrently, temporary_data
from eventstrata.sources.table import DatedTable, Dates, collect_distinct_dates


def remove_stale_duplicates(lake: Lake) -> Dates:
    """Delete event rows that have a later version in bronze; return the changed bronze dates.

    Merging by date leaves a stale duplicate when an event is resent with a different date, so gold
    counts the event twice. Events with a null id are never deleted.
    """
    duplicates = (
        lake.bronze.read()
        .filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(count("*").alias("copies"), F.max("event_ts").alias("_latest"))
        .filter((col("copies") > 1) & col("_latest").isNotNull())
    )
    latest = materialise(duplicates.drop("copies"), "latest-copies")
    is_stale = coalesce(col("event_ts") < col("_latest"), isnotnull("_latest"))
    return _RowDeleter(latest, "event_id", is_stale).from_lake(lake)


def erase_users(lake: Lake, quarantine: DatedTable, user_ids: DataFrame) -> Dates:
    """Delete all events for the users in the `user_id` column; return the changed bronze dates.

    The users are blocklisted first, so the lake rejects their future events. Any quarantined line
    that mentions one of them is deleted entirely, even if it is truncated or also contains other
    users' events.
    """
    distinct_ids = user_ids.select("user_id").dropna().distinct()
    lake.admission.bar_users(distinct_ids)

    def build_deleter(
        df: DataFrame, key: str, **derived_columns: Column
    ) -> _RowDeleter:
        lookup = materialise(df.withColumn("_is_listed", lit(True)), "erased")
        return _RowDeleter(lookup, key, isnotnull("_is_listed"), derived_columns)

    with temporary_data(lake.spark):
        user_deleter = build_deleter(distinct_ids, "user_id")
        matched_lines = find_lines_with_user_ids(
            quarantine.read(), user_deleter.listing.select("user_id")
        )
        line_deleter = build_deleter(matched_lines, "_line", _line=line_digest())
        for deleter, table in (
            (line_deleter, quarantine),
            (user_deleter, lake.admission.refused),
        ):
            deleter.rewrite(table, deleter.affected_dates(table))
        return user_deleter.from_lake(lake)


def expire(lake: Lake, cutoff_date: date) -> Dates:
    """Delete bronze and silver rows dated before `cutoff_date`; return the emptied bronze dates.

    Gold is retained for those dates and never changes again, because the lake rejects any further
    events for them. Rows with a null date never expire.
    """
    lake.admission.bar_dates_before(cutoff_date)
    for layer in (lake.silver, lake.bronze):
        stored_dates = layer.dates() - {None}
        expired_dates = stored_dates - lake.admission.live(stored_dates)
        layer.empty(expired_dates)
    return expired_dates


@dataclass(frozen=True)
class _RowDeleter:
    """Deletes rows that match the `unwanted` predicate after a join to `listing` on `key`.

    The join key is either a stored column or one of the temporary columns in `derived`.
    """

    listing: DataFrame
    key: str
    unwanted: Column
    derived: dict[str, Column] = field(default_factory=dict)

    def from_lake(self, lake: Lake) -> Dates:
        scans = (
            partial(self.affected_dates, table) for table in (lake.silver, lake.bronze)
        )
        silver_dates, bronze_dates = run_concurrently(lake.spark, *scans)
        if silver_dates:
            lake.publish(self._survivors(lake.silver.read(silver_dates)), silver_dates)
        self.rewrite(lake.silver, silver_dates)
        self.rewrite(lake.bronze, bronze_dates)
        return bronze_dates

    def affected_dates(self, table: DatedTable) -> Dates:
        return collect_distinct_dates(
            self._looked_up(table.read()).filter(self.unwanted)
        )

    def rewrite(self, table: DatedTable, dates: Dates) -> None:
        if dates:
            retained_df = self._survivors(table.read_evolved(dates))
            table.replace(retained_df, dates, grouped=fits_broadcast(self.listing))

    def _survivors(self, df: DataFrame) -> DataFrame:
        retained_df = self._looked_up(df).filter(~self.unwanted)
        return retained_df.drop(*self.listing.drop(self.key).columns, *self.derived)

    def _looked_up(self, df: DataFrame) -> DataFrame:
        return join_dimension(df.withColumns(self.derived), self.listing, self.key)
