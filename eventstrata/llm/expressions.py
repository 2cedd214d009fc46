"""Helpers for column expressions that use higher-order array functions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, struct, transform


def let(body: Callable[..., Column], *values: Column) -> Column:
    """Apply `body` to `values`, evaluating each value once however often it is referenced.

    Spark does not eliminate common subexpressions in the lambdas of higher-order functions, and
    may even inline a column into such a lambda.
    """
    names = [f"value_{i}" for i in range(len(values))]
    bindings = struct(
        *(value.alias(name) for value, name in zip(values, names, strict=True))
    )
    return transform(array(bindings), lambda row: body(*(row[name] for name in names)))[
        0
    ]


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array column from a single JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def build_keyword_pattern(keywords: str) -> str:
    """Build a case-insensitive regex for space-separated `keywords` with no adjacent letters."""
    return rf"(?iu:(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?!\p{{L}}))"
