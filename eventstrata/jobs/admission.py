"""Ingestion filters that reject events from erased users and events past the retention cutoff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventstrata.functions.dates import date_literal
from eventstrata.operators.quarantine import line_digest, find_lines_with_user_ids
from eventstrata.operators.skew import filter_by
from eventstrata.runtime import materialise
from eventstrata.schemas import BRONZE_SCHEMA
from eventstrata.sources import files
from eventstrata.sources.events import is_corrupt
from eventstrata.sources.table import DatedTable, Dates, collect_distinct_dates

_VERSION_COLUMNS = ["event_id", "event_ts", "value"]


class AdmissionPolicy:
    """The erased-user list and retention cutoff persisted in the lake at `root`.

    The list only grows and the cutoff only advances, so every later job enforces both
    automatically. `refused` stores events that arrived after their date had expired.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._erased = f"{root}/erased_users"
        self._limits = f"{root}/first_kept_date"
        self.refused = DatedTable(spark, f"{root}/refused", BRONZE_SCHEMA)

    def erased_users(self) -> DataFrame | None:
        """Return the distinct erased `user_id`s, or None if no erasure has been recorded."""
        if not files.exists(self._spark, self._erased):
            return None
        return (
            self._spark.read.schema("user_id string").parquet(self._erased).distinct()
        )

    def bar_users(self, user_ids: DataFrame) -> None:
        """Block further ingestion of events from the users in the `user_id` column."""
        user_ids.select("user_id").dropna().write.mode("append").parquet(self._erased)

    def first_kept_date(self) -> date:
        """Return the retention cutoff; all earlier dates have expired."""
        cutoffs = files.list_visible_names(self._spark, self._limits)
        return max(map(date.fromisoformat, cutoffs), default=date.min)

    def bar_dates_before(self, cutoff_date: date) -> None:
        """Block further ingestion of events dated before `cutoff_date`."""
        files.touch(self._spark, f"{self._limits}/{cutoff_date}")

    def live(self, dates: Dates) -> Dates:
        """Return the non-null, unexpired `dates`, whose silver and gold can still be updated."""
        cutoff_date = self.first_kept_date()
        return {day for day in dates if day is not None and day >= cutoff_date}

    def admit(self, batch: DataFrame) -> DataFrame:
        """Return the rows of a clean batch allowed in bronze; append expired rows to `refused`."""
        erased_ids = self.erased_users()
        cutoff_date = self.first_kept_date()
        if erased_ids is None and cutoff_date == date.min:
            return batch
        batch = materialise(batch, "batch")
        if erased_ids is not None:
            batch = filter_by(batch, erased_ids, "anti")
        is_expired = (col("event_date") < date_literal(cutoff_date)).eqNullSafe(True)
        if expired_dates := collect_distinct_dates(batch.filter(is_expired)):
            existing_versions = (
                self.refused.read(expired_dates).select(_VERSION_COLUMNS).distinct()
            )
            self.refused.append(
                filter_by(batch.filter(is_expired), existing_versions, "anti")
            )
        return batch.filter(~is_expired)

    def admit_corrupt(self, records: DataFrame) -> DataFrame:
        """Return the corrupt records to quarantine, excluding any that reference an erased user."""
        corrupt_records = records.filter(is_corrupt())
        erased_ids = self.erased_users()
        if erased_ids is None:
            return corrupt_records
        blocked_lines = materialise(
            find_lines_with_user_ids(corrupt_records, erased_ids), "erased-lines"
        )
        return filter_by(
            corrupt_records.withColumn("_line", line_digest()), blocked_lines, "anti"
        ).drop("_line")
