"""Define the lake's tables and propagate changes from bronze to silver and gold."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from eventstrata.jobs.admission import AdmissionPolicy
from eventstrata.operators.enrich import enrich
from eventstrata.operators.gold import (
    GRAIN,
    country_daily,
    aggregate_daily_metrics,
    days_to_purchase,
    compute_sql_metric,
)
from eventstrata.operators.merge import (
    MERGE_ORDER,
    merge_by_date,
    resolve_conflicts,
    supersedes,
)
from eventstrata.operators.sizes import fits_broadcast
from eventstrata.runtime import materialize, create_empty_df, run_concurrently
from eventstrata.schemas import (
    BRONZE_SCHEMA,
    COUNTRY_DAILY_SCHEMA,
    DAYS_TO_PURCHASE_SCHEMA,
    SILVER_SCHEMA,
)
from eventstrata.sources import files
from eventstrata.sources.field_types import align_to_table_schema
from eventstrata.sources.table import DatedTable, Dates, repartition_by_date

# Sentinel in the unpublished-dates file that stands for every bronze partition.
_ALL_DATES = "all"


class Lake:
    """Bronze, silver and gold tables under one root directory, all partitioned by event date.

    `metrics` maps custom gold table names to SELECT statements over `{silver}`. They are refreshed
    by partition with the two built-in tables, so a row may depend only on data from its own date.
    """

    def __init__(
        self, spark: SparkSession, root: str, metrics: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = DatedTable(spark, f"{self.root}/bronze", BRONZE_SCHEMA)
        self.silver = DatedTable(spark, f"{self.root}/silver", SILVER_SCHEMA)
        self.country_daily = DatedTable(
            spark, self._gold_path("country_daily"), COUNTRY_DAILY_SCHEMA
        )
        self.days_to_purchase = DatedTable(
            spark, self._gold_path("days_to_purchase"), DAYS_TO_PURCHASE_SCHEMA
        )
        self.admission = AdmissionPolicy(spark, self.root)
        self._unpublished = f"{self.root}/unpublished_dates"
        # Dates on which silver was in sync with bronze just before `merge` updated them.
        self._mirrored: Dates = set()
        self._statements = dict(metrics or {})
        # Resolve the schemas eagerly so that invalid SQL fails the job before its first write.
        self.metrics = {
            name: self._metric_table(
                name,
                compute_sql_metric(create_empty_df(spark, SILVER_SCHEMA), statement),
            )
            for name, statement in self._statements.items()
        }

    def admit(self, batch: DataFrame) -> DataFrame:
        """Align a clean batch's extra fields to their bronze types and apply the admission policy."""
        return self.admission.admit(align_to_table_schema(batch, self.bronze))

    def merge(self, batch: DataFrame) -> Dates:
        """Upsert a clean batch's admitted rows into bronze by date and return the affected dates.

        The dates are marked unpublished first, so a later `promote` picks them up after a failure.
        """

        def track_pending_dates(dates: Dates) -> None:
            self._mirrored = dates - self._diverged(dates - {None})
            self._note_unpublished(*map(str, dates - {None}))

        if not self.bronze.dates():
            self._note_unpublished(_ALL_DATES)
        return merge_by_date(self.bronze, self.admit(batch), track_pending_dates)

    def promote(self, dates: Dates, users: DataFrame) -> None:
        """Merge bronze into silver and recompute gold for `dates` and all unpublished dates.

        Silver is merged rather than overwritten to preserve events missing from bronze. If it was
        in sync with bronze, the bronze merge has already resolved all conflicts, so no further
        shuffle is needed.
        """
        dates = self.admission.live(dates | self._unpublished_dates())
        existing_dates = dates & self.silver.dates()
        if existing_dates <= self._mirrored or supersedes(
            self.bronze.read(dates), self.silver.read(existing_dates)
        ):
            self.rebuild(dates, users)
        else:
            batch = enrich(self.bronze.read_evolved(dates), users)
            self.silver.replace(
                resolve_conflicts(batch, self.silver.read_evolved(existing_dates)),
                existing_dates,
            )
            self.publish(self.silver.read(dates), dates)
        self._mirrored = set()
        files.write_text_file(self.spark, self._unpublished, "")

    def rebuild(self, dates: Dates, users: DataFrame) -> None:
        """Rebuild silver and gold entirely from bronze and `users` for the unexpired `dates`."""
        dates = self.admission.live(dates)
        if dates:
            enriched_events = enrich(self.bronze.read_evolved(dates), users)
            # A broadcast join preserves bronze's partitioning by date.
            self.silver.replace(enriched_events, dates, grouped=fits_broadcast(users))
            self.publish(self.silver.read(dates), dates)

    def publish(self, silver: DataFrame, dates: Dates = frozenset()) -> None:
        """Overwrite every gold table for the dates in `silver`, which must hold full partitions.

        Any partition in `dates` with no qualifying rows is cleared.
        """
        self.publish_figures(aggregate_daily_metrics(silver), dates)
        for name, statement in self._statements.items():
            self.publish_metric(name, statement, silver, dates)

    def publish_figures(
        self, daily_metrics: DataFrame, dates: Dates = frozenset()
    ) -> None:
        """Like `publish`, but write only the two built-in tables from precomputed daily metrics."""
        daily_metrics = materialize(repartition_by_date(daily_metrics))
        run_concurrently(
            self.spark,
            lambda: self.country_daily.replace(
                country_daily(daily_metrics), dates, grouped=True
            ),
            lambda: self.days_to_purchase.replace(
                days_to_purchase(daily_metrics), dates, grouped=True
            ),
        )

    def publish_metric(
        self, name: str, statement: str, silver: DataFrame, dates: Dates = frozenset()
    ) -> DatedTable:
        """Publish a gold table from a SELECT over `{silver}`. Invalid SQL writes nothing."""
        metric = compute_sql_metric(silver, statement)
        table = self._metric_table(name, metric)
        table.replace(metric, dates)
        return table

    def gold(self) -> DataFrame:
        """Return the full outer join of the two built-in gold tables, as stored."""
        return self.country_daily.read().join(
            self.days_to_purchase.read(), GRAIN, "full"
        )

    def _diverged(self, dates: Dates) -> Dates:
        """Return the dates on which silver and bronze differ in row count or version checksum."""
        checksum = bit_xor(xxhash64("event_id", *MERGE_ORDER))
        bronze, silver = (
            layer.read(dates).groupBy("event_date").agg(count("*"), checksum)
            for layer in (self.bronze, self.silver)
        )
        bronze_stats, silver_stats = run_concurrently(
            self.spark, bronze.collect, silver.collect
        )
        return {row.event_date for row in set(bronze_stats) ^ set(silver_stats)}

    def _note_unpublished(self, *entries: str) -> None:
        pending = files.read_text_file(self.spark, self._unpublished).split()
        files.write_text_file(
            self.spark, self._unpublished, "\n".join(sorted({*pending, *entries}))
        )

    def _unpublished_dates(self) -> Dates:
        pending = files.read_text_file(self.spark, self._unpublished).split()
        return (
            self.bronze.dates()
            if _ALL_DATES in pending
            else set(map(date.fromisoformat, pending))
        )

    def _metric_table(self, name: str, metric: DataFrame) -> DatedTable:
        path = self._gold_path(name)
        if not name.isidentifier() or path in (
            self.country_daily.path,
            self.days_to_purchase.path,
        ):
            raise ValueError(f"a gold metric can't be named {name!r}")
        return DatedTable(self.spark, path, metric.schema)

    def _gold_path(self, name: str) -> str:
        return f"{self.root}/gold/{name}"
