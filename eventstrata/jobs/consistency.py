"""Detect and rebuild only the silver and gold partitions that are inconsistent with bronze."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from eventstrata.jobs.lake import Lake
from eventstrata.operators.enrich import enrich
from eventstrata.operators.gold import (
    country_daily,
    aggregate_daily_metrics_from_bronze,
    days_to_purchase,
)
from eventstrata.runtime import materialise, run_concurrently
from eventstrata.sources.table import (
    DatedTable,
    Dates,
    collect_distinct_dates,
    build_date_filter,
)

# Floating-point sums depend on summation order, so daily totals are compared with a tolerance.
VALUE_TOLERANCE = 0.001


def repair_layers(lake: Lake, users: DataFrame) -> DataFrame:
    """Repair silver and both built-in gold tables from bronze and `users`, for unexpired dates.

    Returns one row per inconsistent `layer` and `event_date`, with `missing_rows`,
    `surplus_rows`, `changed_rows` and the post-repair count `rows_after`. Only those partitions
    are overwritten. Silver is first compared by partition checksum to avoid shuffling events in
    partitions that already match.
    """
    filter_unexpired = lake.admission.live

    def build_expected_silver(dates: Dates) -> DataFrame:
        return enrich(lake.bronze.read_evolved(dates), users)

    def repair_silver() -> DataFrame:
        dates = filter_unexpired(lake.bronze.dates() | lake.silver.dates())
        stored = lake.silver.read(dates)
        mismatches = _compute_partition_checksums(
            build_expected_silver(dates).select(stored.columns)
        ) ^ _compute_partition_checksums(stored)
        mismatched_dates = {row.event_date for row in mismatches}
        return _repair_table(
            "silver",
            lake.silver,
            build_expected_silver(mismatched_dates),
            mismatched_dates,
            ["event_id", "event_ts"],
        )

    def repair_gold(layer: str, table: DatedTable, expected: DataFrame) -> DataFrame:
        return _repair_table(
            layer, table, expected, filter_unexpired(table.dates()), ["country"]
        )

    daily_metrics = aggregate_daily_metrics_from_bronze(
        lake.bronze.read(filter_unexpired(lake.bronze.dates())), users
    )
    daily_metrics = materialise(daily_metrics, "figures")
    reports = run_concurrently(
        lake.spark,
        repair_silver,
        partial(
            repair_gold,
            "gold_activity",
            lake.country_daily,
            country_daily(daily_metrics),
        ),
        partial(
            repair_gold,
            "gold_days",
            lake.days_to_purchase,
            days_to_purchase(daily_metrics),
        ),
    )
    return reduce(DataFrame.union, reports)


def differences(
    expected: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the `missing_rows`, `surplus_rows` and `changed_rows` for each date that differs.

    Rows are matched within a date by null-safe equality on `keys`. Duplicates count as surplus.
    """
    value_columns = [
        name for name in stored.columns if name not in ("event_date", *keys)
    ]
    sides = {"expected": expected, "stored": stored}
    expected_structs, stored_structs = (
        df.select("event_date", *keys, struct(*value_columns).alias(side))
        for side, df in sides.items()
    )
    pairs = (
        expected_structs.unionByName(stored_structs, allowMissingColumns=True)
        .groupBy("event_date", *keys)
        .agg(
            (F.count("expected") - F.count("stored")).alias("lacking"),
            *(F.max(side).alias(side) for side in sides),
        )
    )
    is_matched = isnotnull("expected") & isnotnull("stored")
    is_changed = array_contains(array(*map(_is_mismatch, value_columns)), True)
    counts = {
        "missing_rows": F.sum(greatest("lacking", lit(0))),
        "surplus_rows": F.sum(greatest(-col("lacking"), lit(0))),
        "changed_rows": count_if(is_matched & is_changed),
    }
    daily_counts = pairs.groupBy("event_date").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return daily_counts.filter(greatest(*counts) > 0)


def _is_mismatch(name: str) -> Column:
    expected = col("expected")[name]
    stored = col("stored")[name]
    if name != "total_value":
        return ~expected.eqNullSafe(stored)
    is_within_tolerance = (F.abs(expected - stored) <= VALUE_TOLERANCE).eqNullSafe(True)
    return ~(expected.eqNullSafe(stored) | is_within_tolerance)


def _compute_partition_checksums(df: DataFrame) -> set:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    checksum = bit_xor(xxhash64(*df.columns, *map(isnull, df.columns)))
    return set(df.groupBy("event_date").agg(F.count("*"), checksum).collect())


def _repair_table(
    layer: str,
    table: DatedTable,
    expected: DataFrame,
    dates: Dates,
    keys: Sequence[str],
) -> DataFrame:
    # Materialize the report first, since the repair overwrites the files it is computed from.
    report = materialise(differences(expected, table.read(dates), keys), "differences")
    if mismatched_dates := collect_distinct_dates(report):
        table.replace(
            expected.filter(build_date_filter(mismatched_dates)), mismatched_dates
        )
    counts_after = materialise(
        table.read(mismatched_dates).groupBy("event_date").count(), "rows-after"
    )
    return report.join(counts_after, "event_date", "left").select(
        lit(layer).alias("layer"),
        *report.columns,
        coalesce("count", lit(0)).alias("rows_after"),
    )
