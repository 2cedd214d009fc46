"""Quarantine corrupt records for auditing, and recover those that can be repaired."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    element_at,
    explode,
    lit,
    sha2,
    struct,
    to_json,
)

from eventstrata.functions.json_lines import extract_field_values
from eventstrata.operators.dedup import with_event_date
from eventstrata.operators.skew import filter_by
from eventstrata.runtime import materialize
from eventstrata.schemas import QUARANTINE_SCHEMA
from eventstrata.sources.events import (
    BAD_VALUE,
    FROM_FILE_TIME,
    SOURCE_COLUMNS,
    REJECTION_REASONS,
    DEFAULT_EVENT_FORMAT,
    EventFormat,
    is_corrupt,
    parse_lines,
    filter_valid_events,
)
from eventstrata.sources.table import DatedTable, collect_distinct_dates


def get_quarantine_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the quarantine table stored at `path`."""
    return DatedTable(spark, path, QUARANTINE_SCHEMA)


def quarantine_corrupt(
    quarantine: DatedTable, records: DataFrame, time_zone: str = "UTC"
) -> None:
    """Append corrupt records, including duplicates. Nothing is written if there are none.

    The quarantine is append-only. Lines already stored for the same file and delivery are skipped,
    so reruns are idempotent even if the file's modification time has changed. Lines are matched by
    digest because they can be arbitrarily long.
    """
    uses_file_time = records.schema["batch_date"].metadata == FROM_FILE_TIME
    source_keys = ["file_name"] if uses_file_time else SOURCE_COLUMNS
    dedup_key = sha2(to_json(struct("corrupt_record", *source_keys)), 256).alias(
        "_line"
    )
    rejected = with_event_date(records.filter(is_corrupt()), time_zone).select(
        QUARANTINE_SCHEMA.names
    )
    rejected = materialize(rejected)
    if dates := collect_distinct_dates(rejected):
        stored_keys = quarantine.read(dates).select(dedup_key).distinct()
        quarantine.append(
            filter_by(rejected.select("*", dedup_key), stored_keys, "anti").drop(
                "_line"
            )
        )


def line_digest() -> Column:
    """Return the SHA-256 digest of a quarantined line."""
    return sha2("corrupt_record", 256)


def find_lines_with_user_ids(quarantined: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Return the `line_digest`, as `_line`, of each line that references one of `user_ids`.

    `user_ids` must be distinct. Ids are also matched in any array element and in truncated lines.
    """
    referenced_ids = array_append(
        extract_field_values(col("corrupt_record"), "user_id"), col("user_id")
    )
    line_user_ids = quarantined.select(
        line_digest().alias("_line"), explode(referenced_ids).alias("user_id")
    )
    return filter_by(line_user_ids, user_ids, "semi").select("_line").distinct()


def get_rejected_lines(quarantined: DataFrame) -> DataFrame:
    """Return each distinct rejected line with its most severe reason and first delivery date."""
    reasons = lit(list(REJECTION_REASONS))
    most_severe_index = F.min(array_position(reasons, col("reason"))).cast("int")
    return quarantined.groupBy("corrupt_record").agg(
        element_at(reasons, most_severe_index).alias("reason"),
        F.min("batch_date").alias("first_batch_date"),
    )


def repair_quarantined_events(
    quarantined: DataFrame, event_format: EventFormat = DEFAULT_EVENT_FORMAT
) -> DataFrame:
    """Recover events from single-object lines that were rejected only for a quoted number."""
    is_candidate = (col("reason") == BAD_VALUE) & col("corrupt_record").rlike(
        r"\A\s*\{"
    )
    lines = quarantined.filter(is_candidate).select(
        col("corrupt_record").alias("line"), *SOURCE_COLUMNS
    )
    return filter_valid_events(
        parse_lines(lines, replace(event_format, quoted_numbers=True))
    )
