"""Near-duplicate detection with SimHash and a grid join on per-segment popcounts.

Splitting a fingerprint into segments and counting the set bits in each maps it to a point on an
integer grid. Flipping one bit moves the point by one step, so the Manhattan distance between two
points is a lower bound on their fingerprints' Hamming distance. Each point is replicated to the
cells within half the maximum distance, so any two points within the maximum distance share a cell.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

from eventstrata.llm.corpus import texts, words
from eventstrata.llm.joins import prefilter_by_keys
from eventstrata.llm.workspace import scratch
from eventstrata.operators.identity import components
from eventstrata.operators.skew import join_dimension
from eventstrata.runtime import materialise

_SEPARATOR = r"[\x20\x09-\x0D]+"


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's 64-bit `fingerprint` and its near-duplicate `component_id`.

    Fingerprints are linked if they differ in at most `max_distance` bits, and `component_id` is
    the minimum `doc_id` in the connected component. Fingerprints are deduplicated before the join,
    so exact duplicates generate no candidate pairs.

    Null texts and texts without words have fingerprint zero, which is linked like any other. Rows
    with a null id are dropped, rows are deduplicated by id, extra columns are ignored and an empty
    corpus returns no rows.
    """
    with scratch(documents.sparkSession) as persist:
        fingerprints_df = materialise(
            fingerprints(documents, shingle_words), "fingerprints"
        )
        points = fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("point")
        )
        roots = components(links(points, max_distance)).toDF("point", "root")
        component_id = coalesce("root", "point").alias("component_id")
        groups = points.join(roots, "point", "left").select("fingerprint", component_id)
        # Reading both sides from storage lets Spark split a skewed partition.
        members = join_dimension(
            fingerprints_df, materialise(groups, "groups"), "fingerprint"
        )
        return persist(members, "components")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's SimHash: the bits set in more than half of its shingle hashes.

    Shingles are hashed with XXH64 (seed 42) and weighted by frequency. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    word_count = size("words")
    starts = when(
        word_count > 0, sequence(lit(0), greatest(word_count - shingle_words, lit(0)))
    )
    shingle = concat_ws(
        " ", *(get("words", col("start") + i) for i in range(shingle_words))
    )
    hashes = (
        texts(documents)
        .select("doc_id", words(col("text"), _SEPARATOR).alias("words"))
        .withColumn("start", explode_outer(starts))
        .select(
            "doc_id", when(word_count > 0, xxhash64(shingle)).otherwise(0).alias("hash")
        )
    )
    # Each sum packs two counters: bit i in its low half and bit i + 32 in its high half.
    bit_sums = (
        expr(f"sum((hash >>> {i}) & {1 << 32 | 1}) AS bits_{i}") for i in range(32)
    )
    majority_exprs = (
        f"if(2 * ((bits_{i % 32} >>> {i // 32 * 32}) & {(1 << 32) - 1}) > shingles, 1L << {i}, 0L)"
        for i in range(64)
    )
    bit_counts = hashes.groupBy("doc_id").agg(F.count("*").alias("shingles"), *bit_sums)
    return bit_counts.select(
        "doc_id", expr(" | ".join(majority_exprs)).alias("fingerprint")
    )


def links(
    points: DataFrame, max_distance: int, segment_bits: int = 4, cell_capacity: int = 64
) -> DataFrame:
    """Return `point` pairs (`high` > `low`) whose distinct fingerprints are within `max_distance`.

    The result may contain duplicate pairs. Points in a cell with more than `cell_capacity` points
    are instead paired on a finer grid with half the segment width. On the finest grid, points are
    the fingerprints themselves, so a cell only holds fingerprints within half the distance.
    """
    if segment_bits not in (1, 2, 4, 8, 16):
        raise ValueError("segment_bits must be 1, 2, 4, 8 or 16")
    pair_dfs = []
    while True:
        entries = _assign_grid_cells(
            points, segment_bits, radius=(max_distance + 1) // 2
        )
        cell_counts = entries.groupBy("cell").agg(F.count("*").alias("population"))
        cell_counts = materialise(
            cell_counts.filter(col("population") > 1), "populations"
        )
        candidates = prefilter_by_keys(entries, cell_counts, "cell").join(
            cell_counts, "cell"
        )
        candidates = materialise(candidates, "cells")
        is_oversized = (col("population") > cell_capacity) & lit(segment_bits > 1)
        pair_dfs.append(
            _find_near_duplicate_pairs(
                candidates.filter(~is_oversized), segment_bits, max_distance
            )
        )
        if candidates.filter(is_oversized).isEmpty():
            return reduce(DataFrame.unionByName, pair_dfs)
        points = (
            candidates.filter(is_oversized).select("point", "fingerprint").distinct()
        )
        segment_bits //= 2


def _assign_grid_cells(points: DataFrame, segment_bits: int, radius: int) -> DataFrame:
    """Assign each point to every `cell` within `radius` steps, packing each cell into a long."""
    shifts = range(0, 64, segment_bits)

    def get_neighbourhood(cell: Column) -> Column:
        cells = [cell]
        for shift, count in zip(
            shifts, _split_segments(cell, segment_bits), strict=True
        ):
            for adjacent in (
                greatest(count - 1, lit(0)),
                least(count + 1, lit(segment_bits)),
            ):
                cells.append(
                    cell.bitwiseXOR(shiftleft(count.bitwiseXOR(adjacent), shift))
                )
        return array(cells)

    popcounts = _count_segment_bits("fingerprint", segment_bits)
    base_cell = reduce(
        lambda acc, count: acc.bitwiseOR(count), map(shiftleft, popcounts, shifts)
    )
    cells = array(base_cell)
    for _ in range(radius):
        cells = array_distinct(flatten(transform(cells, get_neighbourhood)))
    return points.select("point", "fingerprint", explode(cells).alias("cell"))


def _find_near_duplicate_pairs(
    entries: DataFrame, segment_bits: int, max_distance: int
) -> DataFrame:
    """Self-join on `cell`, then filter by the Manhattan bound and the exact Hamming distance."""
    high_df = entries.select(
        "cell", col("point").alias("high"), col("fingerprint").alias("one")
    )
    low_df = entries.select(
        "cell", col("point").alias("low"), col("fingerprint").alias("other")
    )
    return (
        high_df.join(low_df, "cell")
        .filter(col("high") > col("low"))
        .filter(_manhattan_distance("one", "other", segment_bits) <= max_distance)
        .filter(bit_count(col("one").bitwiseXOR(col("other"))) <= max_distance)
        .select("high", "low")
    )


def _manhattan_distance(left_col: str, right_col: str, segment_bits: int) -> Column:
    pairs = zip(
        _count_segment_bits(left_col, segment_bits),
        _count_segment_bits(right_col, segment_bits),
        strict=True,
    )
    return sum(F.abs(left - right) for left, right in pairs)


def _count_segment_bits(fingerprint_col: str, segment_bits: int) -> list[Column]:
    """Return the number of set bits in each segment."""
    return [
        bit_count(bits).cast("long")
        for bits in _split_segments(col(fingerprint_col), segment_bits)
    ]


def _split_segments(bits: Column, segment_bits: int) -> list[Column]:
    mask = (1 << segment_bits) - 1
    return [
        shiftright(bits, shift).bitwiseAND(mask) for shift in range(0, 64, segment_bits)
    ]
