"""Deduplicate and normalise events for the bronze layer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, max_by, struct, upper

from eventstrata.functions.dates import to_local_date
from eventstrata.functions.values import is_orderable, quoted_col, to_sort_key
from eventstrata.operators.skew import join_dimension
from eventstrata.runtime import materialise

# Versions of an event are ordered by the raw values of these columns; the greatest is kept.
VERSION_ORDER = ("event_ts", "value", "user_id", "event_type")


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregations: Column,
) -> DataFrame:
    """Keep the greatest row per key according to `order_by`, with null lowest and NaN highest.

    Null keys form one group. The remaining columns break ties, so the result never depends on
    input order. `aggregations` are extra aggregates over all rows of the key. Partial aggregation
    runs before the shuffle, so even a heavily duplicated key shuffles only one row per task.
    """
    sort_cols = _get_ordering_columns(df, keys, order_by)
    field_names = {
        col: f"_{i}" for i, col in enumerate(sort_cols) if isinstance(col, str)
    }
    ranking_key = build_ranking_key(df, keys, order_by)
    if is_orderable(df.schema):
        max_row = F.max(ranking_key)
    else:
        row = struct(
            *(quoted_col(name).alias(field) for name, field in field_names.items())
        )
        max_row = max_by(row, ranking_key)
    aggregated = df.groupBy(*keys).agg(
        max_row.alias("_winner"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    top_row = F.col("_winner")
    return aggregated.select(
        *(
            name if name in keys else top_row[field_names[name]].alias(name)
            for name in df.columns
        ),
        *aggregations,
    )


def build_ranking_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Build the struct that `deduplicate_by_key` uses to rank rows with the same key."""
    values = (
        (
            to_sort_key(quoted_col(col), df.schema[col].dataType)
            if isinstance(col, str)
            else col
        )
        for col in _get_ordering_columns(df, keys, order_by)
    )
    return struct(*(value.alias(f"_{i}") for i, value in enumerate(values)))


def _get_ordering_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> list[Column | str]:
    order_names = [col for col in order_by if isinstance(col, str)]
    return [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_names)),
    ]


def get_latest_versions(events: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the latest version of each `event_id`, without normalising it."""
    return deduplicate_by_key(events, ["event_id"], VERSION_ORDER, **aggregations)


def find_duplicate_rows(events: DataFrame) -> DataFrame:
    """Return the rows whose non-null `event_id` occurs more than once.

    Nearly all ids are unique, so counting just the ids first keeps most rows out of later shuffles.
    """
    id_counts = events.filter(F.col("event_id").isNotNull()).groupBy("event_id").count()
    duplicate_ids = materialise(
        id_counts.filter(F.col("count") > 1).toDF("event_id", "_copies"), "repeats"
    )
    return (
        join_dimension(events, duplicate_ids, "event_id")
        .filter(isnotnull("_copies"))
        .drop("_copies")
    )


def with_event_date(events: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Add `event_date`, the date of `event_ts` in `timezone`; null if the timestamp is null."""
    return events.withColumn("event_date", to_local_date("event_ts", timezone))


def normalise_events(events: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Upper-case `event_type`, replace a null `value` with 0 and add `event_date`."""
    return with_event_date(events, timezone).withColumns(
        {"event_type": upper("event_type"), "value": coalesce("value", lit(0.0))}
    )


def clean_events(
    events: DataFrame, timezone: str = "UTC", keep_null_ids: bool = False
) -> DataFrame:
    """Keep the latest version of each event, then normalise it.

    Events with a null id are deduplicated as a single event unless `keep_null_ids` is set.
    Deduplication runs first so that a null value ranks below any non-null value.
    """
    if not keep_null_ids:
        return normalise_events(get_latest_versions(events), timezone)
    has_id = F.col("event_id").isNotNull()
    return normalise_events(
        get_latest_versions(events.filter(has_id)).unionByName(events.filter(~has_id)),
        timezone,
    )
