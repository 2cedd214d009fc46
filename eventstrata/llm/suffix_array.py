"""Executor-side routines for a sparse suffix array: selecting, sorting and comparing suffixes.

A window's anchor is its minimizer: the PREFIX_BYTES-byte substring with the smallest hash. Equal
windows have their anchors at the same offset, and neighbouring windows usually share one. It is
therefore enough to sort the suffixes that start at anchors, each with its windows as context.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from eventstrata.llm.arrays import lengths_to_offsets, concat_ranges, runs

PREFIX_BYTES = 16

# Odd multipliers for hashing the two halves of a prefix.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Suffixes:
    """Anchored suffixes stored as parallel arrays.

    Suffix n has `windows[n]` windows, the first at offset `start[n]`. The suffix itself begins
    `before[n]` bytes after that offset.
    """

    start: np.ndarray
    before: np.ndarray
    windows: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(
            self.start[indices], self.before[indices], self.windows[indices]
        )

    def leads(self, data: np.ndarray) -> np.ndarray:
        """Return the first PREFIX_BYTES bytes of each suffix as fixed-width strings."""
        return extract_byte_windows(data, self.start + self.before, PREFIX_BYTES).view(
            f"S{PREFIX_BYTES}"
        )[:, 0]


def extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a row of `width` bytes for each start offset, zero-padded outside `data`."""
    return sliding_window_view(np.pad(data, width), width)[starts + width]


def anchored_suffixes(
    data: np.ndarray, offsets: np.ndarray, length: int, wave: int = 0, waves: int = 1
) -> Suffixes:
    """Find the anchors of all `length`-byte windows in the texts delimited by `offsets`.

    Anchors are hash-partitioned by prefix into `waves`, and only those in `wave` are returned.
    """
    if len(data) < length:
        return Suffixes(*np.empty((3, 0), np.int64))
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    minimizers = words[:-8] * _HASH_MULTIPLIERS[0]
    minimizers += words[8:] * _HASH_MULTIPLIERS[1]
    minimizers &= np.uint64(0xFFFFFFFF << 32)
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    num_covered = 1
    num_candidates = length - PREFIX_BYTES + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step

    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    in_bounds = (
        boundaries[:-1] < ends[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    start = boundaries[:-1][in_bounds]
    window_counts = np.diff(boundaries)[in_bounds]
    anchor = (minimizers[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return Suffixes(start, anchor - start, window_counts).take(
        (minimizers[start] >> 32) % waves == wave
    )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Argsort the rows of `keys` with Bentley and Sedgewick's three-way radix quicksort.

    Each partition is split on one column into rows less than, equal to and greater than a pivot.
    Only the equal rows advance to the next column. Each pass splits all active partitions at once.
    """
    num_rows, width = keys.shape
    flat_keys = keys.ravel()
    rng = np.random.default_rng(0)
    order, rows = np.empty(num_rows, np.int64), np.arange(num_rows)
    start, size, column = np.array([[0], [num_rows], [0]])
    while True:
        is_active = (size > 1) & (column < width)
        is_active_row = np.repeat(is_active, size)
        order[concat_ranges(start[~is_active], size[~is_active])] = rows[~is_active_row]
        if not is_active.any():
            return order
        rows, start, size, column = (
            rows[is_active_row],
            start[is_active],
            size[is_active],
            column[is_active],
        )
        offsets = lengths_to_offsets(size)[:-1]
        key = flat_keys[rows * width + np.repeat(column, size)]
        pivot = np.repeat(key[offsets + rng.integers(size)], size)
        masks = key < pivot, key == pivot, key > pivot
        num_less, num_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks[:2]
        )
        rows = np.concatenate([rows.compress(mask) for mask in masks])
        start = np.concatenate([start, start + num_less, start + num_less + num_equal])
        size = np.concatenate([num_less, num_equal, size - num_less - num_equal])
        column = np.concatenate([column, column + 1, column])


class SortedStrings:
    """The sort `order` of byte strings and their longest common prefix (LCP) array, `shared`."""

    def __init__(self, strings: np.ndarray, lengths: np.ndarray):
        width = strings.shape[1] // 8 * 8 + 8
        padded = np.zeros((len(strings), width), np.uint8)
        in_bounds = (
            np.arange(strings.shape[1], dtype=np.int32)
            < lengths.astype(np.int32)[:, None]
        )
        np.multiply(strings, in_bounds, out=padded[:, : strings.shape[1]])
        self.order = multikey_quicksort(padded.view(">u8").astype(np.uint64))
        sorted_strings = padded[self.order]
        is_mismatch = sorted_strings[1:] != sorted_strings[:-1]
        is_mismatch[:, -1] = True
        self.shared = np.zeros(len(strings), np.int64)
        self.shared[1:] = is_mismatch.argmax(axis=1)


def find_repeated_windows(
    data: np.ndarray, suffixes: Suffixes, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a smaller id.

    Entry [n, lookback] is the window that starts `lookback` bytes before suffix n. Two windows are
    equal if they match both forward from the anchor to the window end and backward to the window
    start. Matching strings are contiguous in each of the two sort orders.
    """
    lookback_limit = length - PREFIX_BYTES
    anchor = suffixes.start + suffixes.before
    min_lookback = suffixes.before - suffixes.windows + 1
    forward = SortedStrings(
        extract_byte_windows(data, anchor, length), length - min_lookback
    )

    # Only prefixes that occur in multiple documents can produce duplicates.
    starts, sizes = runs(np.cumsum(forward.shared < PREFIX_BYTES))
    suffix_doc_ids = doc_ids[forward.order]
    is_multi_doc = np.minimum.reduceat(suffix_doc_ids, starts) < np.maximum.reduceat(
        suffix_doc_ids, starts
    )
    is_multi_doc = np.repeat(is_multi_doc, sizes)
    rows = forward.order[is_multi_doc]
    forward_lcp = forward.shared[is_multi_doc]
    suffix_doc_ids = suffix_doc_ids[is_multi_doc]
    min_lookback = min_lookback[rows]
    max_lookback = suffixes.before[rows]
    backward = SortedStrings(
        extract_byte_windows(data, anchor[rows] - lookback_limit, lookback_limit)[
            :, ::-1
        ],
        max_lookback,
    )
    backward_rank = np.argsort(backward.order)

    is_duplicate = np.zeros((len(doc_ids), lookback_limit + 1), bool)
    for lookback in range(lookback_limit + 1):
        candidates = np.flatnonzero(
            (min_lookback <= lookback) & (lookback <= max_lookback)
        )
        forward_group = np.cumsum(forward_lcp < length - lookback)[candidates]
        backward_group = np.cumsum(backward.shared < lookback)[
            backward_rank[candidates]
        ]
        window_key = forward_group << 32 | backward_group
        window_order = np.argsort(window_key, kind="stable")
        starts, sizes = runs(window_key[window_order])
        candidates = candidates[window_order]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(suffix_doc_ids[candidates], starts), sizes
        )
        is_duplicate[
            rows[candidates[suffix_doc_ids[candidates] > min_doc_ids]], lookback
        ] = True
    return is_duplicate
