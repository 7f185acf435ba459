"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array."""

import numpy as np


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    return np.diff(lengths_to_bounds(values)[bounds])


def segment_counts(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each segment. Faster than :func:`segment_sums` for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for rows that differ from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values using the SplitMix64 constants."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))
