"""Banded bit-parallel Levenshtein distance (Myers 1999, Hyyrö 2003) as a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    get,
    getbit,
    least,
    length,
    lit,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from eventstrata.llm.expressions import let

MAX_EDITS = 14


def bounded_edit_distance(source: Column, target: Column, max_edits: int) -> Column:
    """Return the edit distance between two strings in code points, capped at `max_edits` + 1."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"a band has to fit an int, so max_edits must be 0 to {MAX_EDITS}"
        )

    def distance_without_prefix(
        left: Column, right: Column, prefix_len: Column
    ) -> Column:
        return let(
            distance_without_suffix,
            substr(left, prefix_len + 1),
            substr(right, prefix_len + 1),
        )

    def distance_without_suffix(left: Column, right: Column) -> Column:
        def trimmed_distance(suffix_len: Column) -> Column:
            trimmed = (
                F.left(text, length(text) - suffix_len) for text in (left, right)
            )
            return let(
                lambda *arrays: _banded_edit_distance(*arrays, max_edits),
                *map(characters, trimmed),
            )

        return let(trimmed_distance, common_affix_length(left, right, F.right))

    distance = let(
        distance_without_prefix,
        source,
        target,
        common_affix_length(source, target, F.left),
    )
    exceeds_length_bound = F.abs(length(source) - length(target)) > max_edits
    return when(exceeds_length_bound, max_edits + 1).otherwise(distance)


def characters(text: Column) -> Column:
    """Split `text` into an array with one string per code point."""
    return when(text == "", array()).otherwise(split(text, ""))


def common_affix_length(
    left: Column, right: Column, get_affix: Callable[[Column, Column], Column]
) -> Column:
    """Find the length of the common prefix (`F.left`) or suffix (`F.right`) by binary search."""
    min_len = least(length(left), length(right))

    def extend_match(matched_len: Column, bit: Column) -> Column:
        next_len = matched_len + call_function("shiftleft", lit(1), bit)
        is_match = (next_len <= min_len) & (
            get_affix(left, next_len) == get_affix(right, next_len)
        )
        return when(is_match, next_len).otherwise(matched_len)

    return aggregate(sequence(length(F.bin(min_len)) - 1, lit(0)), lit(0), extend_match)


def _banded_edit_distance(
    row_chars: Column, col_chars: Column, max_edits: int
) -> Column:
    """Return the edit distance between two character arrays, capped at `max_edits` + 1.

    The array sizes must differ by at most `max_edits`. For each column of the distance matrix, only
    rows within `max_edits` of the diagonal are stored. The bit vectors `rises` and `falls` (VP and
    VN in Hyyrö's notation) mark rows that are one more or one less than the row above. The band
    shifts down one row per column. The distance is tracked along the diagonal that ends in the last
    cell. It never decreases there, so the computation short-circuits once it exceeds `max_edits`.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    padding_mask = (1 << max_edits) - 1
    length_diff = size(row_chars) - size(col_chars)

    def build_state(vp: Column, vn: Column, distance: Column) -> Column:
        return struct(vp.alias("rises"), vn.alias("falls"), distance.alias("distance"))

    def advance(state: Column, col_index: Column) -> Column:
        vp = state["rises"]
        vn = state["falls"]
        distance = state["distance"]

        def find_zero_diagonals(match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def update_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            shifted_d0 = shiftright(d0, 1)
            next_vp = bitwise_not(shifted_d0.bitwiseOR(hp))
            return build_state(
                next_vp.bitwiseOR(d0.bitwiseAND(vp)).bitwiseAND(band_mask),
                shifted_d0.bitwiseAND(hp),
                distance + 1 - getbit(d0, max_edits + length_diff),
            )

        character = get(col_chars, col_index)
        match_mask = sum(
            when(
                get(row_chars, col_index - max_edits + bit) == character, 1 << bit
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )
        return when(distance > max_edits, state).otherwise(
            let(update_state, let(find_zero_diagonals, match_mask))
        )

    initial_state = build_state(
        lit(band_mask ^ padding_mask), lit(padding_mask), F.abs(length_diff)
    )
    col_indices = transform(col_chars, lambda _, index: index)
    return aggregate(col_indices, initial_state, advance)["distance"]
