"""Merge batches of late-arriving and re-sent events into a stored table.

A batch has one row per `event_id`, as produced by `clean_events`. Columns are matched by name, and
a column missing from either side is filled with nulls. All merges are idempotent.

A batch is usually small relative to the partitions it affects, and shares few ids with them. Both
merge strategies therefore find these conflicting ids first and compare only their rows.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    every,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from eventstrata.operators.bloom import build_broadcast_filter
from eventstrata.operators.dedup import deduplicate_by_key, build_ranking_key
from eventstrata.operators.sizes import fits_broadcast, is_small
from eventstrata.operators.skew import (
    build_hot_key_filter,
    filter_by,
    prefilter_by_keys,
)
from eventstrata.runtime import materialize, materialise
from eventstrata.sources.table import (
    DatedTable,
    Dates,
    rebalance_by_date,
    collect_distinct_dates,
)

Order = Sequence[Column | str]

# Columns that determine the latest version of an event. On a tie, the batch row is kept.
MERGE_ORDER = ("event_ts", "value")

# Minimum ratio of stored rows to batch rows that justifies the two extra scans needed to find
# conflicting ids. Below it, a merge by date shuffles all rows instead.
_SMALL_BATCH_RATIO = 4


def resolve_conflicts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the entire latest row per `event_id` across the batch and the stored rows."""
    return _select_latest_versions(_union_candidates(batch, stored), MERGE_ORDER).drop(
        "_is_new"
    )


def supersedes(batch: DataFrame, stored: DataFrame) -> bool:
    """Return whether `resolve_conflicts` would replace every stored row.

    Only ids, timestamps and values are shuffled.
    """
    versions = (df.select("event_id", *MERGE_ORDER) for df in (batch, stored))
    latest_versions = _select_latest_versions(_union_candidates(*versions), MERGE_ORDER)
    return latest_versions.filter(~col("_is_new")).count() == 0


def merge_by_date(
    table: DatedTable, batch: DataFrame, announce: Callable[[Dates], None] | None = None
) -> Dates:
    """Merge a batch into the date partitions it affects, and return those dates.

    No other partition is read or written, so the cost scales with the batch rather than the table.
    The trade-off is that an event re-sent with a different date leaves a stale row in its old
    partition; see `merge_by_key`. Unless the table is empty, `announce` is called with the affected
    dates before any of them is written.
    """
    stored_dates = table.dates()
    if not stored_dates:
        table.replace(batch)
        return table.dates()
    batch = materialize(batch)
    batch_counts = dict(batch.groupBy("event_date").count().collect())
    dates = set(batch_counts)
    if announce:
        announce(dates)
    stored = table.read_evolved(dates)
    if not dates & stored_dates:
        table.replace(batch)
    elif is_small(stored) or stored.count() < _SMALL_BATCH_RATIO * sum(
        batch_counts.values()
    ):
        table.replace(resolve_conflicts(batch, stored), dates)
    else:
        table.replace(
            _resolve_conflicts_small_batch(batch, stored), dates, grouped=True
        )
    return dates


def merge_by_key(
    table: DatedTable, batch: DataFrame, order: Order = MERGE_ORDER
) -> Dates:
    """Upsert a batch, keeping one row per batch id across all dates. Return the rewritten dates."""
    if not table.dates():
        table.replace(batch)
        return table.dates()
    upsert = Upsert(table, batch, order)
    upsert.apply()
    return upsert.dates


class Upsert:
    """A two-step merge by id, for callers that need the affected `dates` before the write.

    The first step scans only the table's ids to find those that are also in the batch. It scans all
    partitions, or only `search_dates` if the caller knows that no other date can contain a match.
    """

    def __init__(
        self,
        table: DatedTable,
        batch: DataFrame,
        order: Order = MERGE_ORDER,
        search_dates: Dates | None = None,
    ) -> None:
        self._table, self._order = table, order
        self._batch = materialise(batch, "batch")
        stored = table.read(search_dates).select("event_id", "event_date")
        matched = filter_by(stored, self._batch.select("event_id"), "semi")
        # Wrap the date in a struct so that collect_set doesn't drop null dates.
        dates = collect_set(struct("event_date")).alias("dates")
        dates_by_id = materialise(
            matched.groupBy("event_id").agg(dates), "contested-ids"
        )
        self._contested = dates_by_id.select("event_id")
        stored_dates = dates_by_id.select(inline("dates"))
        self.dates = collect_distinct_dates(
            self._batch.select("event_date").union(stored_dates)
        )

    def apply(self) -> None:
        """Rewrite the partitions in `dates`: those in the batch and those containing its ids."""
        candidates = _union_candidates(
            self._batch, self._table.read_evolved(self.dates)
        )
        self._table.replace(
            _deduplicate_conflicting_ids(candidates, self._contested, self._order),
            self.dates,
            grouped=True,
        )


def find_new_rows(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `stored`, using a single shuffle.

    Only the columns of `df` are compared.
    """
    stored = prefilter_by_keys(stored.select(df.columns), df)
    flagged = (
        _union_candidates(df, stored)
        .groupBy(df.columns)
        .agg(every("_is_new").alias("_is_new"))
    )
    return flagged.filter("_is_new").drop("_is_new")


def _resolve_conflicts_small_batch(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the same rows as `resolve_conflicts`, grouped by date for writing."""
    # Hashes are smaller than ids, and a collision only causes two extra rows to be compared.
    candidates = _union_candidates(batch, stored).withColumn(
        "_id_hash", xxhash64("event_id")
    )
    duplicates = candidates.groupBy("_id_hash").count().filter(col("count") > 1)
    conflicting_hashes = materialise(duplicates.drop("count"), "contested-ids")
    if fits_broadcast(conflicting_hashes):
        return _deduplicate_conflicting_ids(candidates, conflicting_hashes).drop(
            "_id_hash"
        )
    return rebalance_by_date(resolve_conflicts(batch, stored))


def _deduplicate_conflicting_ids(
    candidates: DataFrame, conflicting_ids: DataFrame, order: Order = MERGE_ORDER
) -> DataFrame:
    """Return the latest row per conflicting id plus all other rows, grouped by date for writing.

    The ids are broadcast, as a Bloom filter if there are too many. The remaining rows of a large
    table then need no shuffle: each task writes back what it read. If broadcasts are disabled in
    the session, all rows are shuffled once by id.
    """
    if fits_broadcast(conflicting_ids):
        key_filter = partial(filter_by, keys=conflicting_ids)
        resolved = _select_latest_versions(key_filter(candidates, how="semi"), order)
    elif key_filter := build_broadcast_filter(conflicting_ids):
        resolved = _deduplicate_with_shuffle(
            key_filter(candidates, how="semi"), conflicting_ids, order
        )
    else:
        return rebalance_by_date(
            _deduplicate_with_shuffle(candidates, conflicting_ids, order).drop(
                "_is_new"
            )
        )
    incoming = candidates.filter("_is_new")
    stored = candidates.filter(~col("_is_new"))
    upserts = resolved.unionByName(key_filter(incoming, how="anti"))
    unchanged = key_filter(stored, how="anti")
    if is_small(stored):
        return rebalance_by_date(unchanged.unionByName(upserts).drop("_is_new"))
    return unchanged.unionByName(rebalance_by_date(upserts)).drop("_is_new")


def _deduplicate_with_shuffle(
    candidates: DataFrame, conflicting_ids: DataFrame, order: Order
) -> DataFrame:
    """Deduplicate the batch's ids with windows in one shuffle, handling hot keys separately."""
    ranking_window = Window.partitionBy("event_id").orderBy(
        build_ranking_key(candidates, ["event_id"], [*order, "_is_new"]).desc()
    )
    id_in_batch = F.max("_is_new").over(Window.partitionBy("event_id"))
    should_keep = (row_number().over(ranking_window) == 1) | ~id_in_batch

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.withColumn("_stays", should_keep).filter("_stays").drop("_stays")

    is_hot_key = build_hot_key_filter(candidates, "event_id")
    if is_hot_key is None:
        return deduplicate(candidates)
    hot_rows = candidates.filter(is_hot_key)
    hot_conflicting_ids = broadcast(conflicting_ids.filter(is_hot_key).toDF("_id"))
    join_condition = col("event_id").eqNullSafe(col("_id"))
    return (
        deduplicate(candidates.filter(~is_hot_key))
        .unionByName(
            _select_latest_versions(
                hot_rows.join(hot_conflicting_ids, join_condition, "semi"), order
            )
        )
        .unionByName(hot_rows.join(hot_conflicting_ids, join_condition, "anti"))
    )


def _union_candidates(batch: DataFrame, stored: DataFrame) -> DataFrame:
    return batch.withColumn("_is_new", lit(True)).unionByName(
        stored.withColumn("_is_new", lit(False)), allowMissingColumns=True
    )


def _select_latest_versions(candidates: DataFrame, order: Order) -> DataFrame:
    return deduplicate_by_key(candidates, ["event_id"], [*order, "_is_new"])
