"""Infer the schema of JSON Lines events."""

from collections.abc import Container, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from eventstrata.functions.json_lines import STRICT_JSON
from eventstrata.runtime import setting
from eventstrata.schemas import (
    ORIGINAL_VALUES_SCHEMA,
    EVENT_SCHEMA,
    QUARANTINE_SCHEMA,
    REPLAYED_FIELD,
    SILVER_SCHEMA,
    build_schema,
)
from eventstrata.sources import files

# The corrupt record column, where Spark's JSON parser stores input it could not parse.
PARSE_ERROR_FIELD = StructField("_fault", StringType())

# Columns added by the pipeline layers. Source fields that collide with them are renamed.
_RESERVED_NAMES = {
    c.name
    for c in (
        *QUARANTINE_SCHEMA,
        *SILVER_SCHEMA,
        *ORIGINAL_VALUES_SCHEMA,
        REPLAYED_FIELD,
        PARSE_ERROR_FIELD,
    )
} - set(EVENT_SCHEMA.names)


def infer_event_schema(
    spark: SparkSession, path: str, string_fields: Iterable[str] = ()
) -> StructType:
    """Infer the schema in one pass: event fields, then `string_fields`, then all other fields.

    The event fields keep their declared types, so one quoted number can't turn a column into a
    string. `string_fields` are typed as strings and included even if absent from the data.
    """
    base_schema = build_schema(
        *EVENT_SCHEMA, **dict.fromkeys(string_fields, StringType())
    )
    # JSON keys are case-sensitive; by default Spark rejects a feed with both `value` and `Value`.
    try:
        with setting(spark, "spark.sql.caseSensitive", True):
            # Recursive lookup disables partition discovery, so delivery folders add no columns.
            inferred_df = spark.read.options(**STRICT_JSON).json(
                path,
                columnNameOfCorruptRecord=PARSE_ERROR_FIELD.name,
                recursiveFileLookup=True,
            )
    except AnalysisException as error:
        if not (files.is_missing_path_error(error) or files.is_no_files_error(error)):
            raise
        return base_schema
    return build_schema(
        *base_schema,
        *(
            c
            for c in inferred_df.schema
            if c.name not in (*base_schema.names, PARSE_ERROR_FIELD.name)
        )
    )


def sanitize_schema(schema: StructType) -> StructType:
    """Resolve field name collisions in `schema` by appending underscores.

    A name collides if it differs only in case from an earlier one or is reserved by a layer.
    """
    return _deduplicate_field_names(schema, _RESERVED_NAMES)


def make_unique_name(name: str, used_names: Container[str]) -> str:
    """Append underscores to `name` until its lowercase form is not in `used_names`."""
    name = name or "_"
    while name.lower() in used_names:
        name += "_"
    return name


def _deduplicate_field_names(
    data_type: DataType, reserved_names: Iterable[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names, fields = set(reserved_names), []
    for field in data_type:
        name = make_unique_name(field.name, used_names)
        used_names.add(name.lower())
        fields.append(StructField(name, _deduplicate_field_names(field.dataType)))
    return StructType(fields)
