"""Schemas of the inputs and of every stored layer."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event types with special handling, in their normalised form.
VIEW = "VIEW"
CLICK = "CLICK"
PURCHASE = "PURCHASE"

UNKNOWN_COUNTRY = "UNKNOWN"


def build_schema(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from existing fields followed by one nullable field per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


EVENT_SCHEMA = build_schema(
    event_id=StringType(),
    user_id=StringType(),
    event_type=StringType(),
    event_ts=TimestampType(),
    value=DoubleType(),
)

DELIVERED_EVENT_SCHEMA = build_schema(*EVENT_SCHEMA, batch_date=DateType())

RAW_USER_SCHEMA = build_schema(
    user_id=StringType(), country=StringType(), signup_date=StringType()
)

USER_UPDATE_SCHEMA = build_schema(
    *RAW_USER_SCHEMA, changed_at=TimestampType(), update_id=LongType()
)

USER_SCHEMA = build_schema(
    user_id=StringType(), country=StringType(), signup_date=DateType()
)

# User table columns that hold lineage metadata rather than user attributes.
USER_PROVENANCE_COLUMNS = ("source_rows", "action", "changed_at", "update_id")

QUARANTINE_SCHEMA = build_schema(
    *EVENT_SCHEMA,
    corrupt_record=StringType(),
    reason=StringType(),
    file_name=StringType(),
    batch_date=DateType(),
    event_date=DateType(),
)

BRONZE_SCHEMA = build_schema(*EVENT_SCHEMA, event_date=DateType())

# Bronze flag that is true for rows replayed from quarantine and null otherwise.
REPLAYED_FIELD = StructField("replayed", BooleanType())

# Raw values that normalisation would lose. Deduplication compares raw values, and another version
# of an event may arrive in any later micro-batch, so streamed rows keep these columns.
ORIGINAL_VALUES_SCHEMA = build_schema(
    sent_type=StringType(), value_was_missing=BooleanType()
)

SILVER_SCHEMA = build_schema(
    BRONZE_SCHEMA["user_id"],
    *(field for field in BRONZE_SCHEMA if field.name != "user_id"),
    country=StringType(),
    signup_date=DateType(),
    is_purchase=BooleanType(),
    days_since_signup=IntegerType(),
)

COUNTRY_DAILY_SCHEMA = build_schema(
    event_date=DateType(),
    country=StringType(),
    total_events=LongType(),
    total_value=DoubleType(),
    total_purchases=LongType(),
    unique_users=LongType(),
)

DAYS_TO_PURCHASE_SCHEMA = build_schema(
    event_date=DateType(), country=StringType(), avg_days_to_purchase=DoubleType()
)
