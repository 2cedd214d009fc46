"""Queries that read raw files and batches, and build the bronze and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession

from eventstrata.jobs.medallion import ingest
from eventstrata.jobs.repair import replay_quarantine
from eventstrata.operators.dedup import clean_events
from eventstrata.operators.quarantine import quarantine_corrupt, get_rejected_lines
from eventstrata.operators.users import cast_user_columns
from eventstrata.plans import sql_terms as sql
from eventstrata.plans.inputs import Inputs, create_lake, create_quarantine
from eventstrata.schemas import EVENT_SCHEMA, REPLAYED_FIELD, RAW_USER_SCHEMA
from eventstrata.sources.events import EventFormat, read_events
from eventstrata.sources.inference import infer_event_schema
from eventstrata.sources.users import read_users


def scan_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event files, returning parsed fields and the raw line of each corrupt record."""
    records = read_events(spark, Inputs(spark, data_dir).event_files())
    return records.select("file_name", *EVENT_SCHEMA.names, "corrupt_record")


SCAN_EVENT_JSON_SQL = f"""
SELECT file_name, {sql.EVENT_COLUMNS}, if(reason IS NULL, NULL, line) AS corrupt_record
FROM {sql.records()}"""


def scan_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the users CSV with IDs as strings and unparseable signup dates as nulls."""
    return cast_user_columns(
        read_users(spark, Inputs(spark, data_dir).user_files(), RAW_USER_SCHEMA)
    )


SCAN_USERS_CSV_SQL = f"SELECT {sql.TYPED_USER_COLUMNS} FROM {sql.CSV_CELLS}"


def users_csv_sampled_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the users CSV, inferring the schema from a 20% sample of its lines."""
    return read_users(spark, Inputs(spark, data_dir).user_files(), schema=None)


def bronze_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each incoming event, with its type and value normalised."""
    return Inputs(spark, data_dir).batch()


BRONZE_CLEAN_SQL = f"SELECT * FROM {sql.BATCH}"


def bronze_clean_keep_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events as in `bronze_clean`, without deduplicating those with a null ID."""
    return clean_events(Inputs(spark, data_dir).deliveries(), keep_null_ids=True)


BRONZE_CLEAN_KEEP_NULL_IDS_SQL = f"""
SELECT * FROM {sql.BATCH} WHERE event_id IS NOT NULL
UNION ALL
SELECT event_id, user_id, upper(event_type), event_ts, coalesce(value, 0), {sql.UTC_DATE}
FROM raw_events WHERE event_id IS NULL"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and normalise the event files; return the stored bronze table."""
    lake = create_lake(spark)
    ingest(
        read_events(spark, Inputs(spark, data_dir).event_files()),
        lake,
        create_quarantine(spark),
    )
    return lake.bronze.read()


BRONZE_INGEST_SQL = f"SELECT * FROM {sql.ingest_lines()}"


def bronze_ingest_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with an inferred schema. Bronze stores all fields; the result includes `channel`."""
    path = Inputs(spark, data_dir).event_files()
    lake = create_lake(spark)
    event_format = EventFormat(
        infer_event_schema(spark, path, ["channel"]), quoted_numbers=True
    )
    ingest(read_events(spark, path, event_format), lake, create_quarantine(spark))
    return lake.bronze.declaring(event_format.schema["channel"]).read()


_LENIENT_EVENTS = f"""(
    SELECT {sql.EVENT_COLUMNS}, channel FROM {sql.records(quoted_numbers=True)}
    WHERE reason IS NULL)"""

BRONZE_INGEST_INFERRED_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, event_date, channel FROM {sql.cleaned(_LENIENT_EVENTS, "channel")}"""


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrupt records quarantined by a single run, with their raw lines."""
    quarantine = create_quarantine(spark)
    quarantine_corrupt(
        quarantine, read_events(spark, Inputs(spark, data_dir).event_files())
    )
    return quarantine.read().select(*EVENT_SCHEMA.names, "corrupt_record", "event_date")


BRONZE_QUARANTINE_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, line AS corrupt_record, {sql.UTC_DATE} AS event_date
FROM {sql.records()} WHERE reason IS NOT NULL"""


def quarantine_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lines quarantined across two successive runs, with rejection reasons."""
    inputs = Inputs(spark, data_dir)
    quarantine = create_quarantine(spark)
    for path in inputs.files_of_two_runs():
        quarantine_corrupt(quarantine, read_events(spark, path))
    return get_rejected_lines(quarantine.read())


QUARANTINE_ACCUMULATE_SQL = f"""
SELECT line AS corrupt_record, min(reason) AS reason, min(batch_date) AS first_batch_date
FROM {sql.records()} WHERE reason IS NOT NULL GROUP BY line"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after repairing and replaying quarantined records with a quoted amount."""
    lake = create_lake(spark)
    quarantine = create_quarantine(spark)
    ingest(read_events(spark, Inputs(spark, data_dir).event_files()), lake, quarantine)
    replay_quarantine(quarantine, lake)
    return (
        lake.bronze.declaring(REPLAYED_FIELD)
        .read()
        .fillna({REPLAYED_FIELD.name: False})
    )


_REPAIRED_EVENTS = f"""(
    SELECT {sql.EVENT_COLUMNS}, true AS replayed FROM {sql.records(quoted_numbers=True)}
    WHERE reason IS NULL AND starts_with(ltrim(line), '{{')
      AND line IN (SELECT line FROM {sql.records()} WHERE reason = 'bad_value'))"""

QUARANTINE_REPLAY_SQL = f"""
SELECT * REPLACE (coalesce(replayed, false) AS replayed)
FROM {sql.merge_batch(sql.ingest_lines(), sql.cleaned(_REPAIRED_EVENTS))}"""
