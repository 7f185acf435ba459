"""Word shingle sets stored as sorted 64-bit hashes, with MinHash signatures and exact Jaccard similarity matching."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import (
    lengths_to_bounds,
    mark_run_starts,
    concat_ranges,
    find_runs,
    splitmix64,
    segment_sums,
)
from ordermill.llm.texts import Texts, window_hashes


class ShingleSets(NamedTuple):
    """The distinct shingles of each text in one flat array, with the offsets that delimit each set."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of ``width`` words. A shorter text gets one, or none if it has no words."""
        words = texts.lowered().words()
        word_counts = np.diff(words.bounds)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        padded_bounds = lengths_to_bounds(shingle_counts + width - 1)
        bounds = lengths_to_bounds(shingle_counts)
        padded = np.zeros(padded_bounds[-1], dtype=np.uint64)
        padded[concat_ranges(padded_bounds[:-1], word_counts)] = words.hashes()
        shingles = splitmix64(
            window_hashes(padded, width)[
                concat_ranges(padded_bounds[:-1], shingle_counts)
            ]
        ).view(np.int64)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_distinct = mark_run_starts(shingles)
        is_distinct[bounds[:-1][shingle_counts > 0]] = True
        return cls(shingles[is_distinct], lengths_to_bounds(is_distinct)[bounds])

    def digests(self) -> list[np.ndarray]:
        """Return two 64-bit hashes per set that together form its fingerprint."""
        return [
            segment_sums(self.shingles, self.bounds),
            segment_sums(splitmix64(self.shingles).view(np.int64), self.bounds),
        ]

    def min_hashes(self, num_hashes: int) -> np.ndarray:
        """Return each set's MinHash signature of ``num_hashes`` one-byte values. Empty sets get zeros."""
        non_empty = np.flatnonzero(np.diff(self.bounds))
        values = self.shingles.astype(np.uint32)
        starts = self.bounds[non_empty]
        factors = splitmix64(np.arange(num_hashes)).astype(np.uint32) | 1
        signatures = np.zeros((len(self.bounds) - 1, num_hashes), dtype=np.uint8)
        signatures[non_empty] = splitmix64(
            np.column_stack(
                [np.minimum.reduceat(values * factor, starts) for factor in factors]
            )
        )
        return signatures

    def spanning_links(self, threshold: Fraction) -> np.ndarray:
        """Return the edges of a spanning forest over pairs of sets with Jaccard similarity of at least ``threshold``.

        Visited sets are compared only with unvisited ones, so a large cluster of duplicates needs few comparisons.
        """
        sizes = np.diff(self.bounds)
        overlaps = OverlapCounter(self)
        numerator, denominator = threshold.as_integer_ratio()
        unvisited = np.flatnonzero(denominator * overlaps.with_any >= numerator * sizes)
        edges, frontier = [], []
        while len(unvisited):
            if not frontier:
                frontier, unvisited = [unvisited[0]], unvisited[1:]
            current = frontier.pop()
            intersections = overlaps.between(current, unvisited)
            is_similar = denominator * intersections >= numerator * (
                sizes[unvisited] + sizes[current] - intersections
            )
            frontier += unvisited[is_similar].tolist()
            edges += [
                (current, neighbour) for neighbour in unvisited[is_similar].tolist()
            ]
            unvisited = unvisited[~is_similar]
        return np.array(edges, dtype=np.int64).reshape(-1, 2)


class OverlapCounter:
    """Computes intersection sizes between shingle sets, using memory proportional to their total size.

    Shingles that occur in more than 1/64 of the sets are stored in per-set bitmaps. Rarer ones use posting lists.
    """

    def __init__(self, sets: ShingleSets):
        num_sets = len(sets.bounds) - 1
        order = np.argsort(sets.shingles)
        set_indices = np.repeat(np.arange(num_sets), np.diff(sets.bounds))
        starts, frequencies = find_runs(mark_run_starts(sets.shingles[order]))
        shingle_ids = np.empty_like(order)
        shingle_ids[order] = np.repeat(np.arange(len(starts)), frequencies)
        is_frequent = frequencies > max(1, num_sets // 64)
        in_bitmap = is_frequent[shingle_ids]
        bit_positions = (np.cumsum(is_frequent) - 1)[shingle_ids[in_bitmap]].astype(
            np.uint64
        )
        self._bits = np.zeros(
            (np.count_nonzero(is_frequent) // 64 + 1, num_sets), dtype=np.uint64
        )
        np.bitwise_or.at(
            self._bits,
            (bit_positions >> 6, set_indices[in_bitmap]),
            1 << (bit_positions & 63),
        )
        is_shared = frequencies[shingle_ids] > 1
        in_postings = is_shared & ~in_bitmap
        self._holders = set_indices[order]
        self._bounds = lengths_to_bounds(in_postings)[sets.bounds]
        self._list_starts = starts[shingle_ids[in_postings]]
        self._list_lengths = frequencies[shingle_ids[in_postings]]
        self.with_any = segment_sums(is_shared, sets.bounds)

    def between(self, set_index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the number of shingles that the set at ``set_index`` shares with each set in ``other_indices``."""
        blocks = np.flatnonzero(self._bits[:, set_index])[:, None]
        bitmap_counts = np.bitwise_count(
            self._bits[blocks, other_indices] & self._bits[blocks, set_index]
        ).sum(axis=0, dtype=np.int64)
        list_slice = slice(self._bounds[set_index], self._bounds[set_index + 1])
        postings = self._holders[
            concat_ranges(self._list_starts[list_slice], self._list_lengths[list_slice])
        ]
        return (
            bitmap_counts
            + np.bincount(postings, minlength=self._bits.shape[1])[other_indices]
        )
