"""Column expressions for parsing JSON lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    to_json,
    transform,
    when,
)

STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

_END_SENTINEL = "end of line"

# Match simple string and numeric field values. In valid JSON, no word character follows a closing
# quote or precedes an opening one, so neither pattern can match inside a key or another string.
_STRING_VALUE_PATTERN = r': ?"\w[^"\\\x00-\x1f]*+"'
_NUMBER_VALUE_PATTERN = r'":(?<=\w":) ?[1-9]\d*+(?:\.\d++)?(?=[,}])'

# Maps Spark type names to JSON types; any unlisted type is numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def is_complete_json(text: Column) -> Column:
    """Check whether `text` is a single complete JSON value with no trailing content.

    Spark's parser stops after the first value, which would silently drop the second of two events
    on the same line. Parsing the text in an array, followed by a sentinel, detects this.
    """
    wrapped = concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))
    return get(from_json(wrapped, "array<string>", STRICT_JSON), 1).eqNullSafe(
        _END_SENTINEL
    )


def extract_json_objects(line: Column) -> Column:
    """Return the objects as JSON strings if `line` is an object or array of objects, else null.

    In the common case, the only closing brace is the last character, so there can be no trailing
    content. Such lines skip validation and are parsed only once, by the caller. Plain text and
    truncated lines are rejected by a cheap regex check to avoid a parser exception per line.
    """
    before_brace = substring_index(line, "}", 1)
    is_flat = line.startswith("{") & (
        octet_length(before_brace) == octet_length(line) - 1
    )
    is_bracketed = line.rlike(r"(?s)\A\s*+[{\[].*[}\]]\s*+\z")
    elements = from_json(line, "array<map<string,string>>", STRICT_JSON)
    return (
        when(is_flat, array(line))
        .when(~is_bracketed, None)
        .when(~is_complete_json(line), None)
        .when(line.rlike(r"\A\s*\{"), array(line))
        .when(
            forall(elements, isnotnull), from_json(line, "array<string>", STRICT_JSON)
        )
    )


def extract_json_objects_lenient(line: Column) -> Column:
    """Like `extract_json_objects`, but accept mixed arrays and drop their non-object elements."""
    elements = transform(
        from_json(line, "array<variant>", STRICT_JSON), lambda v: to_json(v)
    )
    objects = F.filter(elements, lambda text: text.startswith("{"))
    is_array = line.rlike(r"\A\s*\[") & is_complete_json(line)
    return coalesce(extract_json_objects(line), when(is_array, objects))


def extract_field_values(line: Column, field_name: str) -> Column:
    """Extract all values of `field_name` as strings, even if `line` is truncated."""
    raw_values = regexp_extract_all(
        line, lit(rf'"{field_name}"\s*+:\s*+("(?:[^"\\]|\\.)*+|[\w.+-]++)')
    )

    def decode_value(value: Column) -> Column:
        terminated = when(value.startswith('"'), concat(value, lit('"'))).otherwise(
            value
        )
        return get(
            from_json(concat(lit("["), terminated, lit("]")), "array<string>"), 0
        )

    return transform(raw_values, decode_value)


def mask_json_values(line: Column) -> Column:
    """Replace simple string and numeric field values in `line` with fixed placeholders.

    Field names, field types and JSON validity are unchanged.
    """
    return regexp_replace(
        regexp_replace(line, _STRING_VALUE_PATTERN, ':""'), _NUMBER_VALUE_PATTERN, '":1'
    )


def json_type(variant_schema: Column) -> Column:
    """Map a `schema_of_variant` result to its JSON type name."""
    spark_type = substring_index(coalesce(variant_schema, lit("VOID")), "<", 1)
    type_map = create_map(*(lit(text) for pair in _JSON_TYPES.items() for text in pair))
    return coalesce(type_map[spark_type], lit("number"))
