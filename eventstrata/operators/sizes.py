"""Estimate and measure DataFrame sizes to decide whether they can be broadcast."""

from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DatetimeType,
    NumericType,
)

# Spark's UnsafeRow format uses one word per column, plus one for the null bitmap.
_WORD_BYTES = 8


def is_small(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold.

    The estimate is based on input file sizes and ignores filter selectivity. Compression ratios
    can reach 1000x, so it is useful for choosing a strategy but is not an upper bound.
    """
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold, on disk and in memory.

    In-memory size is measured only for small inputs, and is cached per plan and set of input files.
    """
    estimated_bytes = _estimate_size_bytes(df)
    threshold = _get_broadcast_threshold(df)
    if estimated_bytes > threshold:
        return False
    plan = _PlanCacheKey(
        df.semanticHash(), estimated_bytes, frozenset(df.inputFiles()), [df]
    )
    return _get_cached_size_bytes(plan) <= threshold


def max_broadcast_rows(df: DataFrame, num_columns: int) -> int:
    """Return how many rows of `num_columns` numeric columns the session of `df` can broadcast."""
    return max(_get_broadcast_threshold(df), 0) // (_WORD_BYTES * (num_columns + 1))


def measured_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of `df` in bytes. Nested values are measured as strings."""
    names = [f"c{index}" for index in range(len(df.schema))]
    column_sizes = map(
        _column_size_bytes, names, (column.dataType for column in df.schema)
    )
    total_bytes = F.sum(sum(column_sizes, lit(_WORD_BYTES).cast("long")))
    return df.toDF(*names).agg(total_bytes).collect()[0][0] or 0


@dataclass(frozen=True)
class _PlanCacheKey:
    """Cache key for a DataFrame's measured size.

    Measuring pops the DataFrame from `unmeasured`, so the cache holds no reference to it.
    """

    semantics: int
    estimate: int
    files: frozenset[str]
    unmeasured: list[DataFrame] = field(compare=False)


@lru_cache(maxsize=64)
def _get_cached_size_bytes(plan: _PlanCacheKey) -> int:
    return measured_bytes(plan.unmeasured.pop())


def _column_size_bytes(name: str, kind: DataType) -> Column | int:
    if isinstance(kind, NumericType | BooleanType | DatetimeType):
        return _WORD_BYTES
    content = col(name) if isinstance(kind, BinaryType) else col(name).cast("string")
    return coalesce(octet_length(content), lit(0)) + _WORD_BYTES


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()
