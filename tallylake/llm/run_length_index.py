"""Per-shard index: a run-length encoded Burrows-Wheeler transform (BWT) sampled at run boundaries.

Repetitive text has few BWT runs, so the index stores a few values per run and discards the suffix
array. When a string is traversed backwards, its longest common prefix (LCP) with the neighbouring
suffix grows by one inside a run and is read from the stored sample at a run head. See Gagie,
Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded
Space" (2020).
"""

from collections.abc import Iterator

import numpy as np

from tallylake.llm.arrays import changes, lengths_to_offsets, find_roots, sliding_uint64


class RunLengthIndex:
    """A run-length BWT index over multiple strings, each followed by its own terminator.

    Positions are offsets into the concatenated strings, including terminators; string i begins at
    ``starts[i]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts = offsets + np.arange(len(offsets))
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        suffix_lengths = np.repeat(
            self.starts[1:] - 1, np.diff(self.starts)
        ) - np.arange(len(symbols))
        suffix_array = sort_suffixes(symbols, suffix_lengths)
        bwt = np.roll(symbols, 1).take(suffix_array)

        self._heads = np.flatnonzero(changes(bwt) | (bwt == 0))
        self._sizes = np.diff(self._heads, append=len(symbols))
        run_symbols = bwt[self._heads]
        head_suffixes = suffix_array[self._heads]
        tail_suffixes = suffix_array[self._heads + self._sizes - 1]

        # LF mapping: a stable sort by symbol gives the order of the runs in the first BWT column.
        order = np.argsort(run_symbols, kind="stable")
        self._jumps = np.empty_like(self._heads)
        self._jumps[order] = (
            lengths_to_offsets(self._sizes[order])[:-1] - self._heads[order]
        )

        # In that column, the row above a run's head is either the previous run's tail or the last
        # terminator. The two rows share a prefix only if both runs have the same symbol.
        self._samples, self._matched = np.zeros((2, len(order)), np.int64)
        self._samples[order[1:]] = (
            np.where(run_symbols > 0, tail_suffixes, len(symbols))[order[:-1]] - 1
        )
        same_symbol = ~changes(run_symbols[order]) & (run_symbols[order] > 0)
        runs = order[same_symbol]
        prev_runs = order[np.flatnonzero(same_symbol) - 1]
        self._matched[runs] = 1 + _common_prefix_lengths(
            symbols, suffix_lengths, head_suffixes[runs], tail_suffixes[prev_runs]
        )

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._heads)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse all strings backwards, one byte of each per step.

        Each step yields the current positions, their LCP lengths with the lexicographically
        preceding suffixes, and the start positions of those suffixes.
        """
        row_to_run = np.repeat(np.arange(self.runs, dtype=np.int32), self._sizes)
        sizes = np.diff(self.starts) - 1
        rows = np.argsort(-sizes, kind="stable")
        positions = self.starts[rows + 1] - 1
        lcp_lengths = np.zeros(len(rows), np.int64)
        match_positions = self.starts[rows] - 1
        for num_active in np.searchsorted(
            -sizes[rows], -np.arange(sizes.max())
        ).tolist():
            rows, runs = rows[:num_active], row_to_run.take(rows[:num_active]).astype(
                np.int64
            )
            positions = positions[:num_active] - 1
            lcp_lengths = lcp_lengths[:num_active] + 1
            match_positions = match_positions[:num_active] - 1
            head_idx = np.flatnonzero(self._heads[runs] == rows)
            lcp_lengths[head_idx] = self._matched[runs[head_idx]]
            match_positions[head_idx] = self._samples[runs[head_idx]]
            rows = rows + self._jumps[runs]
            yield positions, lcp_lengths, match_positions

    def repeated(self, length: int) -> np.ndarray:
        """Return a mask of positions whose ``length``-byte substring also starts earlier.

        Matches of at least ``length`` bytes link all occurrences of a substring into one group,
        and all but the earliest occurrence are marked.
        """
        parents = np.arange(self.starts[-1])
        for positions, lcp_lengths, match_positions in self.matching_statistics():
            is_long_match = lcp_lengths >= length
            parents[positions[is_long_match]] = match_positions[is_long_match]
        parents, all_positions = find_roots(parents), np.arange(len(parents))
        first_occurrences = all_positions.copy()
        np.minimum.at(first_occurrences, parents, all_positions)
        return first_occurrences[parents] < all_positions


def sort_suffixes(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Suffixes that are identical up to their terminators stay in text order. A suffix is excluded
    from later rounds once its rank is unique.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    symbol_to_code = np.cumsum(np.bincount(symbols) > 0) - 1
    codes = symbol_to_code.take(symbols)
    code_bits = max(int(symbol_to_code[-1]).bit_length(), 1)
    prefix_length = (63 - position_bits) // code_bits
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << code_bits | np.roll(codes, -offset) * (suffix_lengths > offset)

    suffix_array, ranks = np.empty((2, size), np.int64)
    rows = active_suffixes = np.arange(size)
    while len(rows):
        keys, active_suffixes = _sort_pairs(keys, active_suffixes, position_bits)
        suffix_array[rows] = active_suffixes
        is_group_start = changes(keys) | (
            suffix_lengths[active_suffixes] < prefix_length
        )
        group_ranks = ranks[active_suffixes] = np.maximum.accumulate(
            rows * is_group_start
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        rows = rows[is_tied]
        active_suffixes = active_suffixes[is_tied]
        keys = (
            group_ranks[is_tied] << position_bits
            | ranks[active_suffixes + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def _sort_pairs(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by (key, position), packed into one int64 when possible as that is several times faster."""
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.lexsort((positions, keys))
        return keys[order], positions[order]
    packed = np.sort(keys << position_bits | positions)
    return packed >> position_bits, packed & (2**position_bits - 1)


def _common_prefix_lengths(
    symbols: np.ndarray, suffix_lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing eight bytes at a time."""
    words = sliding_uint64((symbols - 1).astype(np.uint8))
    max_lengths = np.minimum(suffix_lengths[left], suffix_lengths[right])
    lcp_lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(max_lengths)
    offset = 0
    while len(active_pairs):
        diff_bits = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        lcp_lengths[active_pairs] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        offset += 8
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > offset)
        ]
    return np.minimum(lcp_lengths, max_lengths)
