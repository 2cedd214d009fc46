"""Data quality reports on raw producer deliveries, before cleaning hides any issues."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    transform,
    when,
)

from eventstrata.functions.dates import to_local_date
from eventstrata.functions.json_lines import (
    STRICT_JSON,
    extract_json_objects_lenient,
    json_type,
    mask_json_values,
)
from eventstrata.operators.dedup import (
    VERSION_ORDER,
    find_duplicate_rows,
    with_event_date,
)
from eventstrata.schemas import EVENT_SCHEMA
from eventstrata.sources.events import REJECTION_REASONS, is_corrupt

EMPTY = "empty"
ALL_GOOD = "all_good"
SOME_BAD = "some_bad"
ALL_BAD = "all_bad"


def compute_file_quality(records: DataFrame) -> DataFrame:
    """Count total and corrupt records per file, plus a grand total row with a null `file_name`."""
    total = count("*")
    corrupt = count_if(is_corrupt())
    verdict = (
        when(corrupt == 0, ALL_GOOD).when(corrupt == total, ALL_BAD).otherwise(SOME_BAD)
    )
    return records.rollup("file_name").agg(
        total.alias("records"),
        corrupt.alias("corrupt_records"),
        (corrupt / total).alias("corrupt_share"),
        verdict.alias("verdict"),
    )


def compute_delivery_quality(records: DataFrame, alert_percent: int = 3) -> DataFrame:
    """Count records and rejections by reason per delivery date, for batch or streaming input.

    `alert` is set when more than `alert_percent` of the day's records are corrupt.
    """
    return records.groupBy("batch_date").agg(
        count("*").alias("records"),
        *(
            count_if(col("reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ),
        (100 * count("reason") > alert_percent * count("*")).alias("alert"),
    )


def compute_field_drift(lines: DataFrame) -> DataFrame:
    """Report schema drift: daily counts and first-seen date per top-level field and JSON type."""
    objects = extract_json_objects_lenient(col("line"))
    entries = map_entries(from_json("text", "map<string,variant>", STRICT_JSON))
    field_window = Window.partitionBy("field_name", "json_type")
    return (
        # Producers send few distinct JSON structures, so group by structure before parsing.
        lines.groupBy("batch_date", mask_json_values(col("line")).alias("line"))
        .count()
        .withColumn("text", explode(objects))
        .select(
            "batch_date",
            "count",
            inline(array_distinct(transform(entries, _describe_json_field))),
        )
        .groupBy("batch_date", "field_name", "json_type")
        .agg(F.sum("count").alias("objects"))
        .withColumn("declared", col("field_name").isin(EVENT_SCHEMA.names))
        .withColumn("first_seen", F.min("batch_date").over(field_window))
    )


def profile_columns(deliveries: DataFrame) -> DataFrame:
    """Count nulls, empty strings and exact distinct values per column and delivery in one scan."""

    def build_cell(name: str, data_type: str) -> Column:
        # Use one field per data type so that values are compared natively, not as strings.
        typed_fields = (
            (
                col(name) if field_type == data_type else lit(None).cast(field_type)
            ).alias(f"as_{field_type}")
            for field_type in ("string", "timestamp", "double")
        )
        return struct(
            lit(name).alias("column_name"), isnull(name).alias("is_null"), *typed_fields
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    unpivoted = deliveries.select(
        "batch_date",
        inline(
            array(*(build_cell(c.name, c.dataType.typeName()) for c in EVENT_SCHEMA))
        ),
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).count()
    return value_counts.groupBy("batch_date", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(col("is_null")).alias("null_count"),
        count_rows_where(col("as_string") == "").alias("empty_count"),
        count_if(~col("is_null")).alias("distinct_count"),
    )


def find_duplicate_ids(deliveries: DataFrame) -> DataFrame:
    """Find duplicate ids and classify each as `exact_copy`, `moved` (date changed) or `conflict`."""
    versions = (
        find_duplicate_rows(deliveries)
        .groupBy("event_id", *VERSION_ORDER)
        .agg(
            count("*").alias("copies"),
            F.min("batch_date").alias("first"),
            F.max("batch_date").alias("last"),
        )
    )
    duplicate_ids = versions.groupBy("event_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        count_distinct(to_local_date("event_ts")).alias("event_dates"),
        F.min("first").alias("first_batch_date"),
        F.max("last").alias("last_batch_date"),
    )
    duplicate_kind = (
        when(col("versions") == 1, "exact_copy")
        .when(col("event_dates") > 1, "moved")
        .otherwise("conflict")
    )
    return duplicate_ids.withColumn("kind", duplicate_kind)


def compute_arrival_lags(deliveries: DataFrame) -> DataFrame:
    """Count rows per event date and arrival lag, with the cumulative share received by each lag."""
    date_window = Window.partitionBy("event_date")
    total_rows = F.sum("row_count")
    return (
        with_event_date(deliveries.filter(col("event_ts").isNotNull()))
        .groupBy("event_date", datediff("batch_date", "event_date").alias("lag_days"))
        .agg(count("*").alias("row_count"))
        .withColumn(
            "complete_share",
            total_rows.over(date_window.orderBy("lag_days"))
            / total_rows.over(date_window),
        )
    )


def _describe_json_field(entry: Column) -> Column:
    field_type = json_type(schema_of_variant(entry["value"]))
    return struct(entry["key"].alias("field_name"), field_type.alias("json_type"))
