"""General-purpose column expressions for event and user data."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    lit,
    map_entries,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from eventstrata.schemas import PURCHASE, UNKNOWN_COUNTRY


def quoted_col(col_name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col("`" + col_name.replace("`", "``") + "`")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value` without Spark re-evaluating it at each reference."""
    return transform(array(value), func)[0]


def is_orderable(data_type: DataType) -> bool:
    """Check whether Spark can sort values of this type; maps and variants are not orderable."""
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)


def to_sort_key(value: Column, data_type: DataType) -> Column:
    """Convert `value` to an orderable sort key. A map becomes a sorted array of `key=value`."""
    if is_orderable(data_type):
        return value
    if not isinstance(data_type, MapType):
        return to_json(value)

    def format_entry(entry: Column) -> Column:
        return concat_ws(
            "=", entry["key"].cast("string"), entry["value"].cast("string")
        )

    return sort_array(transform(map_entries(value), format_entry))


def isin_null_safe(col_name: str, values: Collection) -> Column:
    """Check whether the column is in `values`, with None matching null. Never returns null."""
    non_null_values = [value for value in values if value is not None]
    return when(col(col_name).isNull(), None in values).otherwise(
        col(col_name).isin(non_null_values)
    )


def is_non_empty(col_name: str) -> Column:
    """Return a predicate matching strings that are neither null nor empty."""
    return col(col_name) != ""


def empty_to_null(col_name: str) -> Column:
    """Replace empty strings in the column with null."""
    return when(is_non_empty(col_name), col(col_name))


def country_or_unknown(col_name: str = "country") -> Column:
    """Return the country unchanged, or `UNKNOWN_COUNTRY` if it is null or empty."""
    return coalesce(empty_to_null(col_name), lit(UNKNOWN_COUNTRY))


def is_purchase() -> Column:
    """Check whether `event_type` is exactly `PURCHASE`. Never returns null."""
    return col("event_type").eqNullSafe(PURCHASE)


def is_finite(col_name: str) -> Column:
    """Return a predicate matching numbers that are not null, NaN or infinite."""
    return F.abs(col_name) < float("inf")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 if they are all null."""
    return coalesce(F.sum(value), lit(0))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative integers, rounding half up to two decimal places.

    Integer arithmetic avoids floating-point error on ties such as 1.005.
    """
    return call_function("div", 200 * numerator + denominator, 2 * denominator) / 100
