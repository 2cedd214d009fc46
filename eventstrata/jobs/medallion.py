"""Batch job that loads JSON-lines events and the users CSV into quarantine, bronze, silver and gold.

Each layer is built from the persisted upstream layer, and only for the dates the input affects.
Every step is idempotent, so an interrupted run can be completed by rerunning it.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from eventstrata.jobs.lake import Lake
from eventstrata.operators.dedup import clean_events
from eventstrata.operators.quality import ALL_BAD, ALL_GOOD, EMPTY, SOME_BAD
from eventstrata.operators.quarantine import quarantine_corrupt, get_quarantine_table
from eventstrata.operators.users import user_dimension
from eventstrata.runtime import materialise, run_concurrently, temporary_data
from eventstrata.sources.events import (
    DEFAULT_EVENT_FORMAT,
    EventFormat,
    is_corrupt,
    read_events,
    filter_valid_events,
)
from eventstrata.sources.table import DatedTable, Dates
from eventstrata.sources.users import BY_HEADER, UserColumns, read_users

log = logging.getLogger(__name__)

_LOG_LEVELS = {
    ALL_GOOD: logging.INFO,
    EMPTY: logging.WARNING,
    SOME_BAD: logging.WARNING,
    ALL_BAD: logging.CRITICAL,
}


@dataclass(frozen=True)
class IngestReport:
    """A run's input record counts and the bronze partitions it rewrote."""

    records: int
    corrupt_records: int
    dates: Dates

    @property
    def verdict(self) -> str:
        """The data quality status: `empty`, `all_good`, `some_bad` or `all_bad`."""
        if self.corrupt_records == 0:
            return ALL_GOOD if self.records else EMPTY
        return ALL_BAD if self.corrupt_records == self.records else SOME_BAD


class CorruptThresholdError(RuntimeError):
    """Raised when a run has too many corrupt records. They are quarantined; no layer is changed."""

    def __init__(self, report: IngestReport) -> None:
        super().__init__(
            f"{report.corrupt_records} of {report.records} records were corrupt"
        )
        self.report = report


def run(
    spark: SparkSession,
    events_path: str,
    users_path: str,
    output_path: str,
    quarantine_path: str,
    *,
    form: EventFormat = DEFAULT_EVENT_FORMAT,
    users_schema: UserColumns = BY_HEADER,
    metrics: Mapping[str, str] | None = None,
    max_corrupt_share: float = 1.0,
    after_bronze: Callable[[IngestReport], None] | None = None,
) -> IngestReport:
    """Run the full pipeline. Missing or empty input is a no-op; a failed stage raises.

    Args:
        events_path: Directory of JSON-lines files.
        users_path: Path to the users CSV. If it is missing, every country is unknown.
        output_path: Root directory of the lake.
        quarantine_path: Path to the table for corrupt records.
        form: Event parsing options. Its time zone also determines date boundaries.
        users_schema: Schema of the users CSV, in the form that `read_users` expects.
        metrics: Custom gold table names mapped to SELECT statements over `{silver}`.
        max_corrupt_share: Data quality threshold. If a larger fraction of records is corrupt, the
            run raises CorruptThresholdError before any layer is written.
        after_bronze: Callback run after the bronze write. If it raises, the next run publishes.
    """
    lake = Lake(spark, output_path, metrics)
    records = read_events(spark, events_path, form)
    quarantine = get_quarantine_table(spark, quarantine_path)
    report = ingest(records, lake, quarantine, form.zone, max_corrupt_share)
    if after_bronze:
        after_bronze(report)
    if report.dates:
        with temporary_data(spark):
            lake.promote(
                report.dates,
                user_dimension(read_users(spark, users_path, users_schema)),
            )
    return report


def ingest(
    records: DataFrame,
    lake: Lake,
    quarantine: DatedTable,
    zone: str = "UTC",
    max_corrupt_share: float = 1.0,
) -> IngestReport:
    """Quarantine corrupt records and upsert valid ones into their bronze partitions."""

    def write_valid(events: DataFrame) -> Dates:
        return lake.merge(clean_events(events, zone))

    def write_corrupt(corrupt_records: DataFrame) -> None:
        quarantine_corrupt(
            quarantine, lake.admission.admit_corrupt(corrupt_records), zone
        )

    with temporary_data(lake.spark):
        return route_records(
            materialise(records, "records"),
            write_valid,
            write_corrupt,
            max_corrupt_share,
        )


def route_records(
    records: DataFrame,
    write_valid: Callable[[DataFrame], Dates],
    write_corrupt: Callable[[DataFrame], None],
    max_corrupt_share: float = 1.0,
) -> IngestReport:
    """Route materialized records: valid events to `write_valid`, the rest to `write_corrupt`."""
    total_count, corrupt_count = records.agg(count("*"), count_if(is_corrupt())).first()
    report = IngestReport(total_count, corrupt_count, set())
    log.log(
        _LOG_LEVELS[report.verdict],
        "%s: %d of %d records corrupt",
        report.verdict,
        corrupt_count,
        total_count,
    )
    exceeds_threshold = corrupt_count > Fraction(str(max_corrupt_share)) * total_count
    dates, _ = run_concurrently(
        records.sparkSession,
        lambda: (
            write_valid(filter_valid_events(records))
            if total_count > corrupt_count and not exceeds_threshold
            else set()
        ),
        lambda: write_corrupt(records.filter(is_corrupt())) if corrupt_count else None,
    )
    if exceeds_threshold:
        raise CorruptThresholdError(report)
    return replace(report, dates=dates)
