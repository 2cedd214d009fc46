"""Parse JSON Lines events against a schema, preserving the raw text of corrupt records.

Each record has the schema's fields plus four metadata columns:

- `corrupt_record`: the raw line if the record violates the schema, otherwise null;
- `reason`: `malformed`, `bad_timestamp` or `bad_value` for a corrupt record, otherwise null;
- `file_name` and `batch_date`: the source file and the delivery date.

For input partitioned as `batch_date=.../file_name=.../`, the last two are the partition values.
For unpartitioned input, they are the file's name and its last-modified date in UTC.

Lines are read as text and parsed with `from_json`. Spark's JSON file reader would reject a whole
array for one bad element and drop anything after the first object on a line. Whether it marks a
line as corrupt also depends on which columns a query selects.
"""

import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from eventstrata.functions.dates import (
    to_local_date,
    is_in_supported_range,
    parse_iso_timestamp,
)
from eventstrata.functions.json_lines import (
    STRICT_JSON,
    is_complete_json,
    extract_json_objects,
)
from eventstrata.functions.values import evaluate_once
from eventstrata.runtime import create_empty_df
from eventstrata.schemas import EVENT_SCHEMA, build_schema
from eventstrata.sources import files
from eventstrata.sources.inference import PARSE_ERROR_FIELD, sanitize_schema

log = logging.getLogger(__name__)

MALFORMED = "malformed"
BAD_TIMESTAMP = "bad_timestamp"
BAD_VALUE = "bad_value"

# In priority order: a record with several errors gets the first reason that applies.
REJECTION_REASONS = (MALFORMED, BAD_TIMESTAMP, BAD_VALUE)

SOURCE_COLUMNS = ("file_name", "batch_date")
LINE_SCHEMA = build_schema(
    line=StringType(), batch_date=DateType(), file_name=StringType()
)

_PARTITIONED_TEXT_SCHEMA = "value string, batch_date date, file_name string"
_DATE_PREFIX_PATTERN = r"\s*\d{4}-\d\d?-\d"
_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"

# Infinity literals that Spark accepts but the event format does not allow.
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")

# Column metadata for a `batch_date` derived from a file's mtime, which may change between runs.
FROM_FILE_TIME = {"from_file_time": True}


@dataclass(frozen=True)
class EventFormat:
    """Options for parsing lines into events.

    Attributes:
        schema: the five required event fields, plus any extra fields to keep.
        zone: the time zone for timestamps without an offset.
        quoted_numbers: whether `value` may be a quoted decimal number, such as "12.5".
    """

    schema: StructType = field(default_factory=lambda: EVENT_SCHEMA)
    zone: str = "UTC"
    quoted_numbers: bool = False

    def __post_init__(self) -> None:
        declared = {(column.name, column.dataType) for column in self.schema}
        missing = [
            c.simpleString()
            for c in EVENT_SCHEMA
            if (c.name, c.dataType) not in declared
        ]
        if missing:
            raise ValueError(f"an event schema needs the fields {', '.join(missing)}")


DEFAULT_EVENT_FORMAT = EventFormat()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines with their source columns. Warn and return no rows if `path` is missing."""
    try:
        text_df = spark.read.text(path)
    except AnalysisException as error:
        if not files.is_missing_path_error(error):
            raise
        log.warning("The events path %s does not exist", path)
        return create_empty_df(spark, LINE_SCHEMA)
    if dict(text_df.dtypes).get("file_name", "string") != "string":
        # Partition type inference parsed file names such as 007 as numbers.
        text_df = spark.read.schema("value string, file_name string").text(path)
    return _with_source_columns(text_df)


def stream_lines(
    spark: SparkSession, path: str, delivery_folders: bool = False, **options: str | int
) -> DataFrame:
    """Stream raw lines from a folder, passing `options` to Spark's file source."""
    reader = spark.readStream.options(**options)
    if delivery_folders:
        reader = reader.schema(_PARTITIONED_TEXT_SCHEMA)
    return _with_source_columns(reader.text(path))


def read_events(
    spark: SparkSession, path: str, event_format: EventFormat = DEFAULT_EVENT_FORMAT
) -> DataFrame:
    """Read event records from a JSON Lines folder. Corrupt lines never fail the read."""
    return parse_lines(read_lines(spark, path), event_format)


def parse_lines(
    lines_df: DataFrame, event_format: EventFormat = DEFAULT_EVENT_FORMAT
) -> DataFrame:
    """Parse a batch or stream of lines into records.

    Blank lines are skipped, an array of objects yields one record per element, and any other line
    yields one. An invalid timestamp or value nulls only that field; a malformed line nulls all.
    """
    line = col("line")
    json_text = col("text")
    parsed = col("fields")
    json_objects = coalesce(extract_json_objects(line), array(lit(None).cast("string")))
    validated_df = (
        lines_df.filter(line.startswith("{") | line.rlike(r"\S"))
        .withColumn("text", explode(json_objects))
        .withColumn(
            "fields", _parse_json(json_text, event_format.schema, event_format.zone)
        )
        .withColumn("reason", _rejection_reason(json_text, parsed, event_format.zone))
        .withColumn(
            "rare_time",
            when(
                col("reason") == BAD_TIMESTAMP,
                _parse_fallback_timestamp(json_text, event_format),
            ),
        )
        .withColumn("reason", _reason_after_timestamp_fallback(json_text, event_format))
    )
    # The generator blocks predicate pushdown, so downstream filters don't repeat the parsing.
    return validated_df.select(
        inline(array(_build_record(event_format))), *SOURCE_COLUMNS
    )


def is_corrupt() -> Column:
    """Return a predicate matching records that violate the schema."""
    return col("reason").isNotNull()


def filter_valid_events(records_df: DataFrame) -> DataFrame:
    """Return the valid records without their error and source columns."""
    return records_df.filter(~is_corrupt()).drop(
        "corrupt_record", "reason", *SOURCE_COLUMNS
    )


def _with_source_columns(text_df: DataFrame) -> DataFrame:
    encoded_name = col("_metadata.file_name")
    decoded_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    modified_date = to_local_date("_metadata.file_modification_time")
    metadata_columns = {
        "batch_date": modified_date.alias("batch_date", metadata=FROM_FILE_TIME),
        "file_name": when(encoded_name.contains("%"), decoded_name)
        .otherwise(encoded_name)
        .alias("file_name"),
    }
    return text_df.select(
        col("value").alias("line"),
        *(
            name if name in text_df.columns else fallback
            for name, fallback in metadata_columns.items()
        ),
    )


def _build_record(event_format: EventFormat) -> Column:
    """Build the record struct for one JSON object from the parsing and validation columns."""
    parsed, reason = col("fields"), col("reason")
    is_well_formed = ~reason.eqNullSafe(MALFORMED)
    values = {name: parsed[name] for name in sanitize_schema(event_format.schema).names}
    event_ts = coalesce("rare_time", values["event_ts"])
    values["event_ts"] = when(~reason.eqNullSafe(BAD_TIMESTAMP), event_ts)
    values["value"] = when(
        ~_is_nonstandard_infinity(col("text"), parsed), values["value"]
    )
    if event_format.quoted_numbers:
        unquoted_value = when(
            reason == BAD_VALUE, _parse_quoted_value(col("text"), event_format)
        )
        values["value"] = coalesce(values["value"], unquoted_value)
        reason = when(unquoted_value.isNull(), reason)
    return struct(
        *(when(is_well_formed, value).alias(name) for name, value in values.items()),
        when(reason.isNotNull(), col("line")).alias("corrupt_record"),
        reason.alias("reason"),
    )


def _parse_json(json_text: Column, schema: StructType, time_zone: str) -> Column:
    """Parse JSON into `schema` with sanitized field names, setting PARSE_ERROR_FIELD on errors."""
    options = {
        **STRICT_JSON,
        "timeZone": time_zone,
        "columnNameOfCorruptRecord": PARSE_ERROR_FIELD.name,
    }
    parsed = from_json(json_text, build_schema(*schema, PARSE_ERROR_FIELD), options)
    return parsed.cast(build_schema(*sanitize_schema(schema), PARSE_ERROR_FIELD))


def _rejection_reason(json_text: Column, parsed: Column, time_zone: str) -> Column:
    """Return a record's rejection reason, or null if valid. Only suspect records are reparsed.

    Spark accepts "2026" and "10:00" as timestamps, using the current date for the latter, and reads
    epoch milliseconds as a date tens of thousands of years ahead. All of these are rejected.
    """
    has_parse_error = parsed[
        PARSE_ERROR_FIELD.name
    ].isNotNull() | _is_nonstandard_infinity(json_text, parsed)
    is_in_range = is_in_supported_range(parsed["event_ts"], time_zone)
    lacks_date = json_text.rlike(rf'"event_ts"\s*:\s*"(?!{_DATE_PREFIX_PATTERN})')
    raw_ts = _extract_raw_field(json_text, "event_ts")
    epoch_seconds = from_json(json_text, "event_ts bigint", STRICT_JSON)["event_ts"]
    has_valid_ts = is_in_range.eqNullSafe(True) & (
        raw_ts.rlike(rf"\A{_DATE_PREFIX_PATTERN}") | epoch_seconds.isNotNull()
    )
    return (
        when(json_text.isNull(), MALFORMED)
        .when(~(has_parse_error | lacks_date | is_in_range.eqNullSafe(False)), None)
        .when(~is_complete_json(json_text), MALFORMED)
        .when(raw_ts.isNotNull() & ~has_valid_ts, BAD_TIMESTAMP)
        .when(has_parse_error, BAD_VALUE)
    )


def _extract_raw_field(json_text: Column, name: str) -> Column:
    return from_json(json_text, f"{name} string", STRICT_JSON)[name]


def _is_nonstandard_infinity(json_text: Column, parsed: Column) -> Column:
    is_infinite = F.abs(parsed["value"]).eqNullSafe(float("inf"))
    return when(
        is_infinite,
        _extract_raw_field(json_text, "value").isin(*_NONSTANDARD_INFINITIES),
    ).otherwise(False)


def _parse_fallback_timestamp(json_text: Column, event_format: EventFormat) -> Column:
    """Parse ISO 8601 timestamps that Spark's parser rejects, such as those ending in 10:00Z."""

    def null_if_out_of_range(timestamp: Column) -> Column:
        return when(is_in_supported_range(timestamp, event_format.zone), timestamp)

    timestamp = evaluate_once(
        _extract_raw_field(json_text, "event_ts"),
        lambda raw_ts: parse_iso_timestamp(raw_ts, event_format.zone),
    )
    return evaluate_once(timestamp, null_if_out_of_range)


def _reason_after_timestamp_fallback(
    json_text: Column, event_format: EventFormat
) -> Column:
    """Revalidate the other fields if the fallback set `rare_time`; otherwise keep `reason`."""
    reparsed = _parse_with_string_fields(json_text, event_format, "event_ts")
    has_parse_error = reparsed[
        PARSE_ERROR_FIELD.name
    ].isNotNull() | _is_nonstandard_infinity(json_text, col("fields"))
    return when(isnull("rare_time"), col("reason")).when(has_parse_error, BAD_VALUE)


def _parse_with_string_fields(
    json_text: Column, event_format: EventFormat, *names: str
) -> Column:
    fields = (
        StructField(c.name, StringType()) if c.name in names else c
        for c in event_format.schema
    )
    return _parse_json(json_text, build_schema(*fields), event_format.zone)


def _parse_quoted_value(json_text: Column, event_format: EventFormat) -> Column:
    """Parse a quoted `value` as a double, for records with a valid timestamp and no other error."""

    def parse_number(parsed: Column) -> Column:
        is_number = (
            parsed["value"].rlike(_DECIMAL_PATTERN)
            & parsed[PARSE_ERROR_FIELD.name].isNull()
        )
        return when(is_number, parsed["value"].try_cast("double"))

    return evaluate_once(
        _parse_with_string_fields(json_text, event_format, "event_ts", "value"),
        parse_number,
    )
