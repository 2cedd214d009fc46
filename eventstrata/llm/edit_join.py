"""Edit-distance self-join using segment partitioning (Li et al., "Pass-Join", 2011).

Each string is split into `max_edits` + 1 segments. Any string within `max_edits` of it must contain
one of those segments unchanged, within a range of positions determined by the two lengths.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    desc,
    encode,
    explode,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    struct,
    substr,
    when,
    xxhash64,
)

from eventstrata.llm.edit_distance import bounded_edit_distance
from eventstrata.llm.expressions import array_literal
from eventstrata.llm.joins import prefilter_by_keys
from eventstrata.llm.string_families import find_family_candidates
from eventstrata.runtime import materialise

# Hot keys with this many estimated rows are flagged without shuffling them to a single partition.
_GIANT_BUCKET = 100_000
_MAX_GIANT_BUCKETS = 10_000
_SAMPLED_PER_GIANT = 100


def find_similar_pairs(
    strings: DataFrame, max_edits: int, bucket_capacity: int = 32
) -> DataFrame:
    """Return pairs of `strings` within `max_edits`, as structs `one` and `other` with a `distance`.

    `strings` should be materialised and have a unique long `id`, a unique `line` and a unique sort
    key `place`. Every string with an earlier match is paired with at least one of its earlier
    matches. Candidate generation shuffles only ids and hashes.

    Segments shared by more than `bucket_capacity` strings generate no pairs directly. Those strings
    are matched by `string_families`, which is also exact but is not quadratic in the family size.
    """
    buckets = materialise(
        _find_candidate_buckets(strings, max_edits, bucket_capacity), "buckets"
    )
    candidates = _generate_candidate_pairs(buckets.filter(~col("is_crowded")))
    overflow_ids = buckets.filter("is_crowded").select("id").distinct()
    if not overflow_ids.isEmpty():
        family_pairs = find_family_candidates(
            _filter_by_ids(strings, overflow_ids), max_edits, bucket_capacity
        )
        candidates = candidates.unionByName(family_pairs)
    candidates = materialise(candidates.distinct(), "candidates")

    ids = candidates.select(explode(array("one_id", "other_id")).alias("id")).distinct()
    candidate_strings = materialise(_filter_by_ids(strings, ids), "involved")
    for side in ("one", "other"):
        side_df = candidate_strings.select(
            col("id").alias(f"{side}_id"), struct("*").alias(side)
        )
        candidates = candidates.join(side_df, f"{side}_id")
    distance = bounded_edit_distance(col("one.line"), col("other.line"), max_edits)
    pairs = candidates.select("one", "other", distance.alias("distance"))
    return pairs.filter(col("distance") <= max_edits)


def _filter_by_ids(strings: DataFrame, ids: DataFrame) -> DataFrame:
    return prefilter_by_keys(strings, ids, "id").join(ids, "id", "semi")


def _build_segment_entries(strings: DataFrame, max_edits: int) -> DataFrame:
    """Generate a hash `key` for each string's segments and probe substrings.

    Segments are indexed by string length and segment number, and each string probes the indexes for
    equal or shorter lengths. Segment n is probed only at shifts reachable with n edits before it
    and the remaining edits after it.
    """
    num_segments = max_edits + 1
    probes = (
        {"shorter_by": length_diff, "segment": segment, "shift": shift}
        for length_diff in range(max_edits + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    )
    probes = array_literal(probes, "struct<shorter_by: int, segment: int, shift: int>")

    # UTF-32 is fixed-width, so a substring can be located without scanning from the start.
    encoded = strings.select("id", encode("line", "UTF-32").alias("utf_32"))
    length = shiftright(F.length("utf_32"), 2).cast("long") - col("shorter_by")
    start, end = (
        call_function("div", length * (col("segment") + n), lit(num_segments)).cast(
            "int"
        )
        for n in (0, 1)
    )
    substring = substr("utf_32", 4 * (start + col("shift")) + 1, 4 * (end - start))
    return encoded.select("*", inline(probes)).select(
        "id",
        xxhash64(length, "segment", substring).alias("key"),
        ((col("shorter_by") == 0) & (col("shift") == 0)).alias("is_segment"),
    )


def _find_candidate_buckets(
    strings: DataFrame, max_edits: int, capacity: int
) -> DataFrame:
    """Return the entries of hot keys and of multi-entry buckets that contain an indexed segment.

    `is_crowded` flags hot keys and buckets larger than `capacity`.
    """
    sample = _build_segment_entries(
        strings.sample(_SAMPLED_PER_GIANT / _GIANT_BUCKET, seed=0), max_edits
    )
    hot_keys = (
        sample.groupBy("key")
        .agg(count("*").alias("sampled"))
        .filter(col("sampled") >= _SAMPLED_PER_GIANT)
        .orderBy(desc("sampled"), "key")
        .limit(_MAX_GIANT_BUCKETS)
    )
    is_hot_key = col("sampled").isNotNull()
    window = Window.partitionBy("key")
    bucket_size = count("*").over(window)
    return (
        _build_segment_entries(strings, max_edits)
        .join(broadcast(hot_keys), "key", "left")
        .withColumn("key", when(is_hot_key, col("id")).otherwise(col("key")))
        .withColumns(
            {"population": bucket_size, "is_indexed": F.max("is_segment").over(window)}
        )
        .filter(is_hot_key | col("is_indexed") & (col("population") > 1))
        .withColumn("is_crowded", is_hot_key | (col("population") > capacity))
        .select("id", "key", "is_segment", "is_crowded")
    )


def _generate_candidate_pairs(buckets: DataFrame) -> DataFrame:
    segments = buckets.filter("is_segment").select("key", col("id").alias("found"))
    matches = buckets.join(segments, "key").filter(col("id") != col("found"))
    return matches.select(
        least("id", "found").alias("one_id"), greatest("id", "found").alias("other_id")
    )
