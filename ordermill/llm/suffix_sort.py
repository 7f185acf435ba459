"""Suffix sorting using a merge sort with logarithmic-time comparisons.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over them finds the longest
common prefix (LCP) of two suffixes, and the next byte determines their order. Each merge level is vectorized across
all buckets.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ordermill.llm.arrays import mark_run_starts, concat_ranges, find_runs

HASH_BASE = 0x9E3779B97F4A7C15


def modular_powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of an odd base modulo 2**64, and their modular inverses."""
    return tuple(
        np.full(count, factor, dtype=np.uint64).cumprod()
        for factor in (base, pow(base, -1, 2**64))
    )


class TruncatedSuffixes:
    """Suffixes of the rows of a byte matrix, truncated to ``depth`` and identified by the indices from :meth:`at`."""

    def __init__(self, rows: np.ndarray, depth: int, base: int = HASH_BASE):
        self._stride = rows.shape[1] + 1
        self._depth = depth
        powers, self._inverses = modular_powers(base, rows.shape[1])
        prefix_hashes = np.zeros((len(rows), self._stride), dtype=np.uint64)
        np.cumsum(rows * powers, axis=1, out=prefix_hashes[:, 1:])
        self._prefixes = prefix_hashes.ravel()
        self._bytes = np.pad(rows, ((0, 1), (0, 1))).ravel()

    def at(self, rows: np.ndarray, offsets: np.ndarray | int) -> np.ndarray:
        """Return flat indices of the suffixes at ``offsets`` in ``rows``. Each must have at least ``depth`` bytes."""
        return rows * self._stride + offsets

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes for each pair of suffixes, assuming no hash collisions."""
        hashes = self._prefixes
        left_scale = self._inverses[left % self._stride]
        right_scale = self._inverses[right % self._stride]
        start_diff = hashes[left] * left_scale - hashes[right] * right_scale
        lcp = np.zeros(len(left), dtype=np.int64)
        remaining = self._depth
        while remaining:
            step = (remaining + 1) // 2
            probe = lcp + step
            lcp += step * (
                hashes[left + probe] * left_scale - hashes[right + probe] * right_scale
                == start_diff
            )
            remaining -= step
        return lcp

    def sort(
        self, suffixes: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the stable sort order by bucket and bytes, and a mask of entries that differ from their predecessor.

        Adjacent suffixes are verified byte for byte. If a hash collision corrupted the order, the sort falls back to
        comparing raw bytes.
        """
        order = np.argsort(buckets, kind="stable")
        is_bucket_start = mark_run_starts(buckets[order])
        order = self._merge_sort(suffixes, order, find_runs(is_bucket_start)[1])
        keys = (
            sliding_window_view(self._bytes, self._depth)[suffixes[order]]
            .view(f"S{self._depth}")
            .ravel()
        )
        is_new_key = mark_run_starts(keys)
        if (
            np.where(is_new_key[1:], keys[1:] < keys[:-1], order[1:] < order[:-1])
            & ~is_bucket_start[1:]
        ).any():
            correction = np.lexsort((order, keys, buckets[order]))
            order = order[correction]
            is_new_key = mark_run_starts(keys[correction])
        return order, is_bucket_start | is_new_key

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(left, right)
        return (lcp < self._depth) & (
            self._bytes[left + lcp] < self._bytes[right + lcp]
        )

    def _merge_sort(
        self, suffixes: np.ndarray, order: np.ndarray, bucket_sizes: np.ndarray
    ) -> np.ndarray:
        """Merge bottom-up: rank each right-run suffix in the left run, then fill the free slots from the left run."""
        offsets = concat_ranges(np.zeros_like(bucket_sizes), bucket_sizes)
        width = 1
        while width < bucket_sizes.max(initial=0):
            indices = np.flatnonzero(offsets & width)
            left_ends = indices - (offsets[indices] & (width - 1))
            out_of_order = self._precedes(
                suffixes[order[indices]], suffixes[order[left_ends - 1]]
            )
            indices = indices[out_of_order]
            left_ends = left_ends[out_of_order]
            right_suffixes = suffixes[order[indices]]
            shifts = np.ones(len(indices), dtype=np.int64)
            step = width
            while step := step // 2:
                shifts += step * self._precedes(
                    right_suffixes, suffixes[order[left_ends - shifts - step]]
                )
            # Keep target positions unique even if a hash collision makes the comparisons inconsistent.
            targets = np.maximum.accumulate(
                indices - shifts - np.arange(len(indices))
            ) + np.arange(len(indices))
            merged = np.empty_like(order)
            is_free = np.ones(len(order), dtype=bool)
            is_free[targets] = False
            merged[is_free], merged[targets] = np.delete(order, indices), order[indices]
            order, width = merged, 2 * width
        return order
