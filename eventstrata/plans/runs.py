"""Queries that run the end-to-end batch pipeline on the event files and the users CSV."""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, MapType, StringType

from eventstrata.functions.values import to_sort_key, sum_or_zero
from eventstrata.jobs.medallion import IngestReport, CorruptThresholdError, run
from eventstrata.jobs.reconcile import reconcile, count_stored_rows
from eventstrata.operators.users import user_dimension
from eventstrata.plans import sql_terms as sql
from eventstrata.plans.inputs import (
    SECOND_RUN_FROM,
    Inputs,
    create_lake,
    create_quarantine,
)
from eventstrata.runtime import materialise, new_workspace_path, run_concurrently
from eventstrata.schemas import EVENT_SCHEMA, SILVER_SCHEMA, build_schema
from eventstrata.sources.events import (
    EventFormat,
    parse_lines,
    read_events,
    stream_lines,
)
from eventstrata.sources.landing import land_event_lines
from eventstrata.sources.users import read_users
from eventstrata.streaming.layers import medallion_stream

# Extra fields that `medallion_custom_schema` adds to the five standard event fields.
FURTHER_FIELDS = build_schema(
    channel=StringType(),
    context=MapType(StringType(), StringType()),
    tags=ArrayType(StringType()),
)

# `medallion_quality_gate` processes this batch date in a separate run, and blocks any run whose
# corrupt record ratio exceeds this threshold.
GATED_DELIVERY = date(2026, 3, 4)
MAX_CORRUPT_SHARE = 0.035

_SILVER = sql.enrich_events(sql.ingest_lines(), sql.CSV_USERS)


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files into quarantine, bronze, silver and gold, and return both gold tables."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(spark)
    events_path, users_path = run_concurrently(
        spark, inputs.event_files, inputs.user_files
    )
    run(spark, events_path, users_path, lake.root, create_quarantine(spark).path)
    return lake.gold()


MEDALLION_FULL_RUN_SQL = f"SELECT * FROM {sql.join_gold_tables(_SILVER)}"


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both gold tables after two incremental runs, each merging only its own batches."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(spark)
    quarantine = create_quarantine(spark)
    users_path, batch_paths = run_concurrently(
        spark, inputs.user_files, inputs.files_of_two_runs
    )
    for events_path in batch_paths:
        run(spark, events_path, users_path, lake.root, quarantine.path)
    return lake.gold()


_BRONZE_OF_TWO_RUNS = sql.merge_batch(
    sql.ingest_lines(f"batch_date < DATE '{SECOND_RUN_FROM}'"),
    sql.ingest_lines(f"batch_date >= DATE '{SECOND_RUN_FROM}'"),
)
_SILVER_OF_TWO_RUNS = sql.enrich_events(_BRONZE_OF_TWO_RUNS, sql.CSV_USERS)

MEDALLION_INCREMENTAL_RUN_SQL = (
    f"SELECT * FROM {sql.join_gold_tables(_SILVER_OF_TWO_RUNS)}"
)


def medallion_new_files_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both gold tables after two runs on one directory, each reading only new files."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(spark)
    quarantine = create_quarantine(spark)
    landing_dir = new_workspace_path(spark, "inbox")
    checkpoint = new_workspace_path(spark, "checkpoint")
    users = user_dimension(read_users(spark, inputs.user_files()))
    for lines in inputs.lines_of_two_runs():
        land_event_lines(lines, landing_dir)
        records = parse_lines(stream_lines(spark, landing_dir, delivery_folders=True))
        medallion_stream(records, lambda: users, lake, quarantine, checkpoint).drain()
    return lake.gold()


MEDALLION_NEW_FILES_RUN_SQL = MEDALLION_INCREMENTAL_RUN_SQL


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after two runs, with the second interrupted after bronze and restarted."""

    def interrupt_run(_: IngestReport) -> None:
        raise InterruptedError("the run was stopped between bronze and silver")

    inputs = Inputs(spark, data_dir)
    lake = create_lake(spark)
    quarantine = create_quarantine(spark)
    users_path, (first_path, second_path) = run_concurrently(
        spark, inputs.user_files, inputs.files_of_two_runs
    )
    run(spark, first_path, users_path, lake.root, quarantine.path)
    with suppress(InterruptedError):
        run(
            spark,
            second_path,
            users_path,
            lake.root,
            quarantine.path,
            after_bronze=interrupt_run,
        )
    run(spark, second_path, users_path, lake.root, quarantine.path)
    return lake.silver.read()


MEDALLION_RESTART_SQL = f"SELECT * FROM {_SILVER_OF_TWO_RUNS}"


def medallion_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per layer and date after each of two runs on the same input."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(spark)
    quarantine = create_quarantine(spark)
    events_path, users_path = run_concurrently(
        spark, inputs.event_files, inputs.user_files
    )

    def run_and_count(run_number: int) -> DataFrame:
        run(spark, events_path, users_path, lake.root, quarantine.path)
        return count_stored_rows(lake, quarantine).select(
            lit(run_number).alias("run_number"), "*"
        )

    # Materialise the first run's counts before the second run overwrites the underlying files.
    return materialise(run_and_count(1), "counts").unionByName(run_and_count(2))


_REJECTED = f"(SELECT * FROM {sql.records()} WHERE reason IS NOT NULL)"

MEDALLION_RERUN_SQL = f"""
SELECT unnest([1, 2]) AS run_number, *
FROM {sql.count_rows_by_layer(_REJECTED, sql.ingest_lines(), _SILVER)}"""


def medallion_custom_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after two runs with extra string, map and array fields in the event schema."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(spark)
    quarantine = create_quarantine(spark)
    users_path, batch_paths = run_concurrently(
        spark, inputs.user_files, inputs.files_of_two_runs
    )
    event_format = EventFormat(build_schema(*EVENT_SCHEMA, *FURTHER_FIELDS))
    for events_path in batch_paths:
        run(
            spark,
            events_path,
            users_path,
            lake.root,
            quarantine.path,
            form=event_format,
        )
    entries = to_sort_key(col("context"), FURTHER_FIELDS["context"].dataType)
    silver = lake.silver.declaring(*FURTHER_FIELDS).read()
    return silver.select(
        *SILVER_SCHEMA.names, "channel", entries.alias("context_entries"), "tags"
    )


def _batch_with_extra_fields_sql(predicate: str) -> str:
    events = f"""(
    SELECT {sql.EVENT_COLUMNS}, channel,
           list_sort([concat_ws('=', entry.key, entry.value ->> '$')
                      FOR entry IN map_entries(TRY_CAST(context AS MAP(VARCHAR, JSON)))])
           AS context_entries,
           if(json_type(tags) = 'ARRAY', tags ->> '$[*]', NULL) AS tags
    FROM (SELECT *, (object -> 'context') AS context, (object -> 'tags') AS tags
          FROM {sql.records(predicate)})
    WHERE reason IS NULL AND coalesce(json_type(context), 'NULL') IN ('NULL', 'OBJECT')
      AND coalesce(json_type(tags), 'NULL') IN ('NULL', 'ARRAY'))"""
    return sql.cleaned(
        events, "channel DESC NULLS LAST, context_entries DESC NULLS LAST, tags"
    )


_BRONZE_WITH_FURTHER_FIELDS = sql.merge_batch(
    _batch_with_extra_fields_sql(f"batch_date < DATE '{SECOND_RUN_FROM}'"),
    _batch_with_extra_fields_sql(f"batch_date >= DATE '{SECOND_RUN_FROM}'"),
)

MEDALLION_CUSTOM_SCHEMA_SQL = "SELECT * FROM " + sql.enrich_events(
    _BRONZE_WITH_FURTHER_FIELDS, sql.CSV_USERS, "channel", "context_entries", "tags"
)

_GATE_REPORT = """
    run_number int, records long, corrupt_records long, held boolean,
    quarantine_lines long, bronze_rows long, silver_rows long, gold_events long"""


def medallion_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return layer counts after each of three runs, blocking any with too many corrupt records."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(spark)
    quarantine = create_quarantine(spark)
    batch_date = col("batch_date")
    predicates = (
        batch_date < GATED_DELIVERY,
        batch_date == GATED_DELIVERY,
        batch_date > GATED_DELIVERY,
    )
    landing_steps = (
        partial(inputs.event_files, inputs.event_lines().filter(predicate))
        for predicate in predicates
    )
    users_path, *batch_paths = run_concurrently(
        spark, inputs.user_files, *landing_steps
    )
    run_with_threshold = partial(run, spark, max_corrupt_share=MAX_CORRUPT_SHARE)

    results = []
    for run_number, events_path in enumerate(batch_paths, start=1):
        try:
            report, is_blocked = (
                run_with_threshold(events_path, users_path, lake.root, quarantine.path),
                False,
            )
        except CorruptThresholdError as error:
            report, is_blocked = error.report, True
        layer_counts = run_concurrently(
            spark,
            quarantine.read().select("corrupt_record").distinct().count,
            lake.bronze.read().count,
            lake.silver.read().count,
            lambda: lake.country_daily.read()
            .agg(sum_or_zero("total_events"))
            .first()[0],
        )
        results.append(
            (
                run_number,
                report.records,
                report.corrupt_records,
                is_blocked,
                *layer_counts,
            )
        )
    return spark.createDataFrame(results, _GATE_REPORT)


_RUN_NUMBER = f"CAST(2 + sign(batch_date - DATE '{GATED_DELIVERY}') AS INTEGER)"


def _accepted_batch_sql(run_number: int) -> str:
    return sql.cleaned(f"""(
        SELECT {sql.EVENT_COLUMNS} FROM parsed JOIN runs USING (run_number)
        WHERE run_number = {run_number} AND reason IS NULL AND NOT held)""")


MEDALLION_QUALITY_GATE_SQL = f"""
WITH parsed AS (SELECT *, {_RUN_NUMBER} AS run_number FROM {sql.records()}),
runs AS (
    SELECT run_number, count(line) AS records, count(reason) AS corrupt_records,
           count(reason) > {MAX_CORRUPT_SHARE} * count(line) AS held
    FROM (SELECT unnest([1, 2, 3]) AS run_number) LEFT JOIN parsed USING (run_number) GROUP BY 1),
after_1 AS {_accepted_batch_sql(1)},
after_2 AS {sql.merge_batch("after_1", _accepted_batch_sql(2))},
after_3 AS {sql.merge_batch("after_2", _accepted_batch_sql(3))},
bronze AS (
    SELECT 1 AS run_number, * FROM after_1
    UNION ALL SELECT 2, * FROM after_2 UNION ALL SELECT 3, * FROM after_3)
SELECT run_number, records, corrupt_records, held,
       (SELECT count(DISTINCT line) FROM parsed
        WHERE reason IS NOT NULL AND parsed.run_number <= runs.run_number) AS quarantine_lines,
       count(value) AS bronze_rows, count(event_date) AS silver_rows,
       count(event_id) FILTER (event_date IS NOT NULL) AS gold_events
FROM runs LEFT JOIN bronze USING (run_number) GROUP BY 1, 2, 3, 4"""


def medallion_missing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity table for a run with no users file, where every country is unknown."""
    lake = create_lake(spark)
    events_path = Inputs(spark, data_dir).event_files()
    run(
        spark,
        events_path,
        new_workspace_path(spark, "no-users"),
        lake.root,
        create_quarantine(spark).path,
    )
    return lake.country_daily.read()


_NO_USERS = "(SELECT NULL::VARCHAR AS user_id, NULL::VARCHAR AS country, NULL::DATE AS signup_date)"

MEDALLION_MISSING_USERS_SQL = f"""
SELECT * FROM {sql.aggregate_activity(sql.enrich_events(sql.ingest_lines(), _NO_USERS))}"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile one run's daily record counts across quarantine, bronze, silver and gold."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(spark)
    quarantine = create_quarantine(spark)
    events_path, users_path = run_concurrently(
        spark, inputs.event_files, inputs.user_files
    )
    run(spark, events_path, users_path, lake.root, quarantine.path)
    return reconcile(read_events(spark, events_path), lake, quarantine)


LAYER_RECONCILIATION_SQL = f"""
WITH fates AS (
    SELECT {sql.UTC_DATE} AS event_date, event_id, reason,
           reason IS NULL AND row_number() OVER (
               PARTITION BY event_id, reason ORDER BY event_ts DESC NULLS LAST) = 1 AS survives
    FROM {sql.records()})
SELECT event_date, count(*) AS records, count(reason) AS quarantined,
       count(*) FILTER (reason IS NULL AND NOT survives) AS superseded,
       count(*) FILTER (survives) AS bronze_rows,
       count(event_date) FILTER (survives) AS silver_rows,
       count(event_date) FILTER (survives AND event_id IS NOT NULL) AS gold_events
FROM fates GROUP BY 1"""
