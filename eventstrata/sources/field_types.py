"""Handle schema drift by pinning each extra event field to the type it was first stored with."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from eventstrata.functions.values import quoted_col
from eventstrata.schemas import ORIGINAL_VALUES_SCHEMA, REPLAYED_FIELD
from eventstrata.sources import files
from eventstrata.sources.table import DatedTable

_TEXT_SUFFIX = "_text"


def align_to_table_schema(batch_df: DataFrame, table: DatedTable) -> DataFrame:
    """Make the schema of `batch_df` compatible with the existing data in `table`.

    A field is widened to its stored type where that is lossless, and a struct may gain fields.
    On any other type change, the field is stored as a string with a `_text` suffix. The types are
    recorded in a sidecar file in the table's folder to avoid scanning other partitions.
    """
    fixed_names = {
        field.name for field in (*table.schema, *ORIGINAL_VALUES_SCHEMA, REPLAYED_FIELD)
    }
    extra_fields = [field for field in batch_df.schema if field.name not in fixed_names]
    if not extra_fields:
        return batch_df
    schema_path = f"{table.path}/_field_types.json"
    stored_json = files.read_text_file(table.spark, schema_path)
    stored_schema = (
        StructType.fromJson(json.loads(stored_json))
        if stored_json
        else table.read_evolved().schema
    )
    known_fields = {field.name.lower(): field for field in stored_schema}
    batch_names = set(map(str.lower, batch_df.columns))

    columns = {name: quoted_col(name) for name in batch_df.columns}
    for field in extra_fields:
        value = columns[field.name]
        existing_field = known_fields.get(field.name.lower(), field)
        name, data_type = existing_field.name, _merge_types(
            existing_field.dataType, field.dataType
        )
        if data_type is None and _can_widen(field.dataType, existing_field.dataType):
            value = value.cast(existing_field.dataType)
            data_type = existing_field.dataType
        elif data_type is None:
            is_atomic = isinstance(field.dataType, AtomicType)
            value = value.cast("string") if is_atomic else to_json(value)
            data_type = StringType()
            name = (
                name
                if existing_field.dataType == data_type
                else _resolve_text_column_name(name, known_fields, batch_names)
            )
        columns[field.name] = value.alias(name)
        known_fields[name.lower()] = StructField(name, data_type)
    if (updated_json := StructType(list(known_fields.values())).json()) != stored_json:
        files.write_text_file(table.spark, schema_path, updated_json)
    return batch_df.select(*columns.values())


def _merge_types(stored_type: DataType, new_type: DataType) -> DataType | None:
    """Return a type that can read Parquet files of both types, or None if they are incompatible."""
    if isinstance(stored_type, ArrayType) and isinstance(new_type, ArrayType):
        element_type = _merge_types(stored_type.elementType, new_type.elementType)
        return None if element_type is None else ArrayType(element_type)
    if not (isinstance(stored_type, StructType) and isinstance(new_type, StructType)):
        return (
            stored_type
            if stored_type.simpleString() == new_type.simpleString()
            else None
        )
    fields = {field.name.lower(): field for field in stored_type}
    for field in new_type:
        existing_field = fields.get(field.name.lower(), field)
        merged_type = _merge_types(existing_field.dataType, field.dataType)
        if merged_type is None or existing_field.name != field.name:
            return None
        fields[field.name.lower()] = StructField(field.name, merged_type)
    return StructType(list(fields.values()))


def _can_widen(new_type: DataType, stored_type: DataType) -> bool:
    return isinstance(new_type, IntegralType) and isinstance(
        stored_type, LongType | DoubleType
    )


def _resolve_text_column_name(
    name: str, known_fields: dict[str, StructField], batch_names: set[str]
) -> str:
    name += _TEXT_SUFFIX
    existing_field = known_fields.get(name.lower(), StructField(name, StringType()))
    if name.lower() in batch_names or existing_field.dataType != StringType():
        return _resolve_text_column_name(name, known_fields, batch_names)
    return existing_field.name
