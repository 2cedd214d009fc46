"""Skew-aware joins and ordering for data in which hot keys hold a large share of the rows."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from eventstrata.functions.dates import HOUR, time_bucket
from eventstrata.functions.values import quoted_col
from eventstrata.operators.sizes import fits_broadcast, is_small
from eventstrata.runtime import materialise

# Session config: the row count at which a group is too large for one task.
SKEW_THRESHOLD_SETTING = "spark.eventstrata.crowdedRows"
DEFAULT_SKEW_THRESHOLD = 250_000

MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Sentinel slice id for keys that are not split.
UNSPLIT_SLICE = 1 << 62

# Sentinel slice id for a hot key's rows with a null timestamp. Sorts before all other slices.
_NULL_TIME_SLICE = -(1 << 62)

_JoinFn = Callable[[DataFrame, DataFrame], DataFrame]


def build_hot_key_filter(rows: DataFrame, *keys: str) -> Column | None:
    """Build a predicate matching keys with too many rows for one task, or None if there are none.

    Row counts are estimated from a sample. Only the MAX_HOT_KEYS largest keys are included, so any
    key over that limit holds at most 1 / MAX_HOT_KEYS of the rows. Callers use the predicate only
    to choose an execution strategy for each row, so it never affects results.
    """
    hashes = sorted(_find_hot_keys(rows, keys, part=lit(0)))
    return xxhash64(*keys).isin(hashes) if hashes else None


def join_dimension(facts: DataFrame, dimension: DataFrame, *keys: str) -> DataFrame:
    """Left-join a dimension that has at most one row per key. A null key matches nothing."""
    dimension_columns = (name for name in dimension.columns if name not in keys)
    columns = [quoted_col(name) for name in (*facts.columns, *dimension_columns)]

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, list(keys), "left").select(columns)

    return _skew_aware_join(join, facts, dimension, keys)


def prepare_for_dimension_join(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Materialize expensive `facts` if joining them to `dimension` would recompute them."""
    return facts if fits_broadcast(dimension) else materialise(facts, "facts")


def filter_by(
    rows: DataFrame, keys: DataFrame, how: Literal["semi", "anti"]
) -> DataFrame:
    """Filter `rows` with a null-safe semi or anti join against `keys`, which must be distinct."""
    conditions = [col(name).eqNullSafe(col(f"_key_{name}")) for name in keys.columns]

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(
            right.toDF(*(f"_key_{name}" for name in keys.columns)), conditions, how
        )

    return _skew_aware_join(join, rows, keys, keys.columns)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `rows` ahead of a shuffle, returning a superset of those that match `keys`.

    If `rows` is large and `keys` is small, as with a micro-batch, unmatched rows are dropped during
    the scan. Otherwise all rows are returned, since filtering could itself require a shuffle.
    """
    if is_small(rows) or not fits_broadcast(keys := keys.distinct()):
        return rows
    return filter_by(rows, keys, "semi")


def with_slices(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a `slice` column that splits each key's ordered rows into ranges one task can handle.

    `order_by` must start with a timestamp. Within a key, `slice` is non-decreasing in that order.
    Regular keys get the single slice UNSPLIT_SLICE, and hot keys get one slice per hour. A key that
    reaches the skew threshold within one hour is range-partitioned evenly on all `order_by`
    columns, which also splits rows with the same timestamp.
    """
    hour = coalesce(time_bucket(order_by[0], HOUR), lit(_NULL_TIME_SLICE))
    hot_keys = _find_hot_keys(rows, [key], part=hour)
    if not hot_keys:
        return rows.withColumn("slice", lit(UNSPLIT_SLICE))
    hourly_slices = rows.withColumn(
        "slice", when(xxhash64(key).isin(*hot_keys), hour).otherwise(UNSPLIT_SLICE)
    )
    if not any(hot_keys.values()):
        return hourly_slices
    has_hot_hour = xxhash64(key).isin(*filter(hot_keys.get, hot_keys))
    range_partitioned = rows.filter(has_hot_hour).repartitionByRange(key, *order_by)
    # Range boundaries are resampled on each evaluation, so materialize to keep slice ids stable.
    range_slices = materialise(
        range_partitioned.withColumn("slice", spark_partition_id()), "slices"
    )
    return hourly_slices.filter(~has_hot_hour).unionByName(range_slices)


def _skew_aware_join(
    join: _JoinFn, left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a join whose `right` side has at most one row per key.

    Broadcasts `right` if it fits, and otherwise uses a shuffle join. Rows with a hot key bypass the
    shuffle and are broadcast-joined to just their matching `right` rows, of which there are at
    most MAX_HOT_KEYS.
    """
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            f"the types of {', '.join(keys)} differ between the sides of a join"
        )
    if fits_broadcast(right):
        return join(left, broadcast(right))
    is_hot_key = build_hot_key_filter(left, *keys)
    # Force a sort-merge join so Spark does not auto-broadcast a side whose size it underestimates.
    shuffle_side = right.hint("merge") if is_small(right) else right
    if is_hot_key is None:
        return join(left, prefilter_by_keys(shuffle_side, left.select(*keys)))
    hot_joined = join(left.filter(is_hot_key), broadcast(right.filter(is_hot_key)))
    return join(left.filter(~is_hot_key), shuffle_side).unionByName(hot_joined)


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], part: Column
) -> dict[int, bool]:
    """Map each hot key's hash to whether any single `part` of it reaches the skew threshold."""
    if is_small(rows):
        return {}
    threshold = int(
        rows.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    estimated_count = col("count") / fraction
    hot_keys = (
        rows.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("hash"), part.alias("part"))
        .count()
        .groupBy("hash")
        .agg(
            F.sum(estimated_count).alias("size"),
            F.max(estimated_count).alias("largest_part"),
        )
        .filter(col("size") >= threshold)
        .orderBy(desc("size"))
        .limit(MAX_HOT_KEYS)
    )
    return {row.hash: row.largest_part >= threshold for row in hot_keys.collect()}
