"""Re-Pair compression of one shard's token ids (Larsson and Moffat, 2000), in vectorised passes."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from eventstrata.llm.arrays import lengths_to_offsets, runs

_MAGIC = b"REPAIR01"


@dataclass(frozen=True)
class Grammar:
    """A `sequence` of symbols and the rules that expand them to token ids.

    A symbol below `terminals` is a token id. Symbol `terminals + n` expands to `left[n]` followed
    by `right[n]`, for a total of `lengths[n]` token ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in `[start, stop)`, expanding only symbols that overlap the range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.terminals, np.int64), self.lengths]
        )
        offsets = lengths_to_offsets(symbol_lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        token_ids = np.empty(offsets[last] - offsets[first], np.uint32)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        while len(symbols):
            # A nonterminal is overwritten by its left child in the next pass.
            token_ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rules = symbols[nonterminal_indices] - self.terminals
            positions = positions[nonterminal_indices]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate([positions, positions + symbol_lengths[left]])
        return token_ids[start - offsets[first] : stop - offsets[first]]

    def to_bytes(self) -> bytes:
        """Serialise as a header of sizes and the four arrays, each in the fewest byte planes."""
        header, planes = [self.terminals], []
        for values in (self.left, self.right, self.lengths, self.sequence):
            byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
            header += [len(values), byte_width]
            planes += [
                (values >> 8 * plane).astype(np.uint8).tobytes()
                for plane in range(byte_width)
            ]
        return b"".join([_MAGIC, np.array(header, "<u8").tobytes(), *planes])

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise a grammar written by `to_bytes`."""
        if not data.startswith(_MAGIC):
            raise ValueError("these bytes are no stored grammar")
        header = np.frombuffer(data, "<u8", 9, len(_MAGIC))
        offset, arrays = len(_MAGIC) + header.nbytes, []
        for count, byte_width in header[1:].reshape(4, 2).tolist():
            values = np.zeros(count, np.int64)
            for plane in range(byte_width):
                values |= (
                    np.frombuffer(data, np.uint8, count, offset).astype(np.int64)
                    << 8 * plane
                )
                offset += count
            arrays.append(values)
        return cls(int(header[0]), *arrays)


def compress(token_ids: np.ndarray, min_count: int = 4, min_gain: float = 0) -> Grammar:
    """Replace frequent pairs with new symbols until no pair occurs `min_count` times.

    Where pairs overlap, the more frequent is replaced, as in Re-Pair, but each pass applies all
    non-conflicting replacements. `min_count` accounts for the three integers stored per rule.
    A positive `min_gain` stops early, once a pass shortens the sequence by at most that fraction.
    """
    num_terminals = int(token_ids.max(initial=0)) + 1
    sequence = token_ids.astype(np.int64)
    left = right = np.empty(0, np.int64)
    symbol_lengths = np.ones(num_terminals, np.int64)
    is_candidate = np.ones(len(sequence), bool)
    while len(sequence) >= 2 * min_count:
        frequent_positions, counts = _find_frequent_pairs(
            sequence, np.flatnonzero(is_candidate[:-1]), len(symbol_lengths), min_count
        )
        positions, counts = _select_non_overlapping_pairs(
            frequent_positions, counts, len(sequence), min_count
        )
        first_positions = positions[lengths_to_offsets(counts)[:-1]]
        new_left = sequence[first_positions]
        new_right = sequence[first_positions + 1]
        sequence[positions] = np.repeat(
            len(symbol_lengths) + np.arange(len(counts)), counts
        )
        # Rare pairs stay rare, so recount only frequent pairs and those containing a new symbol.
        is_candidate = np.zeros(len(sequence), bool)
        is_candidate[frequent_positions] = is_candidate[positions - 1] = True
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        is_candidate = is_candidate.compress(keep_mask)
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[new_left] + symbol_lengths[new_right]
        )
        if len(positions) <= min_gain * len(sequence):
            break
    return Grammar(num_terminals, left, right, symbol_lengths[num_terminals:], sequence)


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, num_symbols: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Filter `positions` to frequent pairs, sorted by pair and position, and count each pair."""
    pair_keys = sequence[positions] * num_symbols + sequence[1:][positions]
    pair_keys, positions = _sort_by_key(pair_keys, positions, num_symbols * num_symbols)
    shifted_keys = pair_keys[min_count - 1 :]
    reaches_min_count = pair_keys[: len(shifted_keys)] == shifted_keys
    is_frequent = np.zeros(len(pair_keys), bool)
    for shift in range(min_count):
        is_frequent[shift : shift + len(reaches_min_count)] |= reaches_min_count
    return positions.compress(is_frequent), runs(pair_keys.compress(is_frequent))[1]


def _select_non_overlapping_pairs(
    positions: np.ndarray, counts: np.ndarray, sequence_length: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and counts of frequent pairs that overlap no higher-priority pair."""
    # Break ties consistently, so that repeated subsequences parse identically, and in hash order,
    # so that a run of equally frequent pairs yields many replacements per pass.
    pair_ids = np.arange(len(counts))
    pair_priorities = np.empty(len(counts), np.int32)
    pair_priorities[np.argsort(counts << 32 | pair_ids * 0x9E3779B1 & 0xFFFFFFFF)] = (
        pair_ids + 1
    )
    priorities = np.repeat(pair_priorities, counts)
    # In a run of one symbol only every other pair can be replaced.
    overlaps = (
        np.flatnonzero((np.diff(positions) == 1) & (priorities[1:] == priorities[:-1]))
        + 1
    )
    run_starts, run_lengths = runs(overlaps - np.arange(len(overlaps)))
    priorities[
        overlaps[(overlaps - np.repeat(overlaps[run_starts], run_lengths)) % 2 == 0]
    ] = 0
    # A pair that is rare once self-overlaps are excluded must not block its neighbours.
    disjoint_counts = np.add.reduceat(
        priorities > 0, lengths_to_offsets(counts)[:-1], dtype=np.int64
    )
    priorities *= np.repeat(disjoint_counts >= min_count, counts)

    # No pair starts at the last position, so it also serves as the sentinel for index -1.
    priority_by_position = np.zeros(sequence_length, np.int32)
    priority_by_position[positions] = priorities
    is_selected = (priorities > priority_by_position[positions - 1]) & (
        priorities > priority_by_position[1:][positions]
    )
    selected_counts = np.add.reduceat(
        is_selected, lengths_to_offsets(counts)[:-1], dtype=np.int64
    )
    is_selected &= np.repeat(selected_counts >= min_count, counts)
    return (
        positions.compress(is_selected),
        selected_counts[selected_counts >= min_count],
    )


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort `keys` (all below `upper_bound`) with their `positions`, which ascend within ties."""
    position_bits = int(positions.max(initial=0)).bit_length()
    if upper_bound.bit_length() + position_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], positions[order]
    # Sorting bit-packed (key, position) integers is several times faster than an argsort.
    packed = keys << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & (1 << position_bits) - 1
