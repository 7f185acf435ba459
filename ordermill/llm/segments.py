"""NumPy routines for substring deduplication: computing anchors, extracting segments and comparing them.

A *window* is a substring of ``length`` bytes. Its *anchor* is its minimizer: the minimum hash of its substrings of
about half that length, so equal windows have equal anchors. A *segment* is a run of consecutive windows with the
same anchor. A *verdict* is a match record for a run of windows. Its ``like`` field is ``SEEN_EARLIER`` if they occur
in an earlier document, or else the start offset of identical windows in the same document.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ordermill.llm.arrays import (
    lengths_to_bounds,
    mark_run_starts,
    concat_ranges,
    find_runs,
    splitmix64,
)
from ordermill.llm.suffix_sort import HASH_BASE, TruncatedSuffixes, modular_powers
from ordermill.llm.texts import Texts

BYTES_PER_STEP = 1 << 16
SEGMENTS_PER_SORT = 4096
LEADING_BYTES = 4

_LOCATION_SCHEMA = [("doc", "<i8"), ("start", "<i4"), ("windows", "<i2")]
_LOCATION_FIELDS = [name for name, _ in _LOCATION_SCHEMA]
ANCHOR_DTYPE = np.dtype([*_LOCATION_SCHEMA, ("known_shared", "?"), ("anchor", "<u4")])
VERDICT_DTYPE = np.dtype([*_LOCATION_SCHEMA, ("like", "<i4")])
SEEN_EARLIER = -1


def _build_records(dtype: np.dtype, locations: np.ndarray, **fields) -> np.ndarray:
    records = np.zeros(len(locations), dtype)
    for name, values in (
        {name: locations[name] for name in _LOCATION_FIELDS} | fields
    ).items():
        records[name] = values
    return records


def has_multiple_documents(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return whether each group, delimited by ``starts``, contains more than one distinct document id."""
    return np.minimum.reduceat(doc_ids, starts) != np.maximum.reduceat(doc_ids, starts)


class SegmentMatcher:
    """Extracts and compares segments for windows of ``length`` bytes."""

    def __init__(self, length: int):
        if not 2 * LEADING_BYTES <= length <= 4096:
            raise ValueError(
                f"A repeated passage has from {2 * LEADING_BYTES} to 4096 bytes."
            )
        self._length = length
        self._anchor_length = length // 2 - 1
        self._most_windows = length - self._anchor_length + 1
        self._width = length + self._most_windows - 1
        self.dtype = np.dtype(
            [*_LOCATION_SCHEMA, ("anchor", "<u4"), ("bytes", "u1", self._width)]
        )

    def anchors(
        self, texts: Texts, doc_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of segment locations with 32-bit truncated anchors, paired with the full 64-bit anchors."""
        powers, inverse_powers = modular_powers(
            HASH_BASE, BYTES_PER_STEP + self._length
        )
        # Windows starting at or after a text's limit would cross into the next text.
        start_limits = np.maximum(
            texts.bounds[1:] - self._length + 1, texts.bounds[:-1]
        )
        for offset in range(0, len(texts.data) - self._length + 1, BYTES_PER_STEP):
            chunk = texts.data[offset : offset + BYTES_PER_STEP + self._length - 1]
            prefix_hashes = np.zeros(len(chunk) + 1, dtype=np.uint64)
            np.cumsum(chunk * powers[1 : len(chunk) + 1], out=prefix_hashes[1:])
            minimizers = (
                prefix_hashes[self._anchor_length :]
                - prefix_hashes[: -self._anchor_length]
            )
            minimizers *= inverse_powers[: len(minimizers)]
            range_size = 1
            while step := min(range_size, self._most_windows - range_size):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                range_size = range_size + step
            is_start = mark_run_starts(minimizers)
            for boundaries in (texts.bounds - offset, start_limits - offset):
                is_start[
                    boundaries[slice(*np.searchsorted(boundaries, [0, len(is_start)]))]
                ] = True
            starts, lengths = find_runs(is_start)
            num_splits = (lengths - 1) // self._most_windows
            is_start[
                np.repeat(starts, num_splits)
                + self._most_windows
                * concat_ranges(np.ones_like(num_splits), num_splits)
            ] = True
            starts, lengths = find_runs(is_start)
            doc_indices = np.searchsorted(texts.bounds, offset + starts, "right") - 1
            in_bounds = offset + starts < start_limits[doc_indices]
            starts, doc_indices, anchors = (
                starts[in_bounds],
                doc_indices[in_bounds],
                splitmix64(minimizers[starts[in_bounds]]),
            )
            locations = np.zeros(len(starts), ANCHOR_DTYPE)
            locations["doc"], locations["start"] = (
                doc_ids[doc_indices],
                offset + starts - texts.bounds[doc_indices],
            )
            locations["windows"], locations["anchor"] = (
                lengths[in_bounds],
                anchors >> 32,
            )
            yield locations, anchors

    def cut(
        self,
        texts: Texts,
        doc_ids: np.ndarray,
        locations: np.ndarray,
        hot_anchors: np.ndarray,
    ) -> Iterator[tuple]:
        """Extract the segments at ``locations`` and yield pairs of deduplicated segments and early verdicts.

        ``doc_ids`` must be ascending. A segment whose anchor is in ``hot_anchors`` is split into single windows,
        each anchored by a hash of all its bytes.
        """
        byte_slices = sliding_window_view(
            np.pad(texts.data, (0, self._width)), self._width
        )
        locations = locations.take(np.argsort(locations["anchor"]))
        for offset in range(0, len(locations), SEGMENTS_PER_SORT):
            batch = locations[offset : offset + SEGMENTS_PER_SORT]
            segment_bytes = byte_slices[
                texts.bounds[np.searchsorted(doc_ids, batch["doc"])] + batch["start"]
            ]
            segment_bytes *= (
                np.arange(self._width) < batch["windows"][:, None] + self._length - 1
            )
            segments, verdicts = self._thin(
                _build_records(
                    self.dtype, batch, anchor=batch["anchor"], bytes=segment_bytes
                )
            )
            is_hot = np.isin(segments["anchor"], hot_anchors)
            yield segments.compress(~is_hot), verdicts
            if is_hot.any():
                yield self._thin(self._single_windows(segments.compress(is_hot)))

    def judge(self, segments: np.ndarray) -> Iterator[np.ndarray]:
        """Compare segments and yield verdicts. The input must include every segment for each anchor it contains."""
        order = np.argsort(segments["anchor"])
        group_starts = np.flatnonzero(mark_run_starts(segments["anchor"][order]))
        for batch_indices in np.split(
            order, group_starts[mark_run_starts(group_starts // SEGMENTS_PER_SORT)][1:]
        ):
            distinct, verdicts = self._thin(segments.take(batch_indices))
            yield verdicts
            starts, sizes = find_runs(mark_run_starts(distinct["anchor"]))
            is_shared = np.repeat(
                has_multiple_documents(distinct["doc"], starts), sizes
            )
            yield self._judge_windows(distinct.compress(is_shared))

    def covered(
        self, verdicts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document id, start and end of each maximal repeated span, given all verdicts for each document."""
        doc_ids, doc_indices = np.unique(verdicts["doc"], return_inverse=True)
        max_offsets = np.zeros(len(doc_ids), dtype=np.int64)
        np.maximum.at(
            max_offsets,
            doc_indices,
            np.maximum(verdicts["start"], verdicts["like"]).astype(np.int64),
        )
        bounds = lengths_to_bounds(max_offsets + self._width + 1)
        starts = bounds[doc_indices] + verdicts["start"]
        num_windows = verdicts["windows"]
        seen_earlier = verdicts["like"] == SEEN_EARLIER
        is_repeated = np.zeros(bounds[-1], dtype=bool)
        for offset in range(self._most_windows):
            is_repeated[starts[seen_earlier & (num_windows > offset)] + offset] = True
        starts = starts[~seen_earlier]
        num_windows = num_windows[~seen_earlier]
        source_starts = (bounds[doc_indices] + verdicts["like"])[~seen_earlier]
        num_repeated = 0
        while num_repeated < (num_repeated := np.count_nonzero(is_repeated)):
            for offset in range(self._most_windows):
                is_repeated[starts[num_windows > offset] + offset] |= is_repeated[
                    source_starts[num_windows > offset] + offset
                ]
        span_starts, span_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        span_ends = span_ends + self._length - 1
        merge_indices = np.flatnonzero(span_starts[1:] <= span_ends[:-1])
        span_starts = np.delete(span_starts, merge_indices + 1)
        span_ends = np.delete(span_ends, merge_indices)
        doc_indices = np.searchsorted(bounds, span_starts, "right") - 1
        return (
            doc_ids[doc_indices],
            span_starts - bounds[doc_indices],
            span_ends - bounds[doc_indices],
        )

    def _thin(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate whole segments, keeping one from the earliest document and returning verdicts for the rest."""
        segments = segments.take(np.argsort(segments["doc"]))
        suffixes = TruncatedSuffixes(segments["bytes"], self._width)
        bucket_keys = segments["anchor"].astype(np.int64) << 16 | segments["windows"]
        order, is_start = suffixes.sort(
            suffixes.at(np.arange(len(segments)), 0), bucket_keys
        )
        distinct = segments.take(order[is_start])
        duplicates = segments.take(order[~is_start])
        source_indices = (is_start.cumsum() - 1)[~is_start]
        source_starts = np.where(
            distinct["doc"][source_indices] < duplicates["doc"],
            SEEN_EARLIER,
            distinct["start"][source_indices],
        )
        return distinct, _build_records(VERDICT_DTYPE, duplicates, like=source_starts)

    def _windows(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's segment index and its offset within that segment."""
        counts = segments["windows"].astype(np.int64)
        return np.repeat(np.arange(len(segments)), counts), concat_ranges(
            np.zeros_like(counts), counts
        )

    def _single_windows(self, segments: np.ndarray) -> np.ndarray:
        rows, offsets = self._windows(segments)
        window_bytes = sliding_window_view(segments["bytes"], self._length, axis=1)[
            rows, offsets
        ]
        window_records = _build_records(self.dtype, segments.take(rows), windows=1)
        window_records["start"] += offsets
        window_records["anchor"] = (
            splitmix64(window_bytes @ modular_powers(HASH_BASE, self._length)[0]) >> 32
        )
        window_records["bytes"][:, : self._length] = window_bytes
        return window_records

    def _judge_windows(self, segments: np.ndarray) -> np.ndarray:
        """Group equal windows by suffix sort and return verdicts for those outside each group's earliest document."""
        rows, offsets = self._windows(segments)
        prefixes = (
            sliding_window_view(segments["bytes"], LEADING_BYTES, axis=1)[rows, offsets]
            .view(">u4")
            .ravel()
        )
        suffixes = TruncatedSuffixes(segments["bytes"], self._length)
        bucket_keys = segments["anchor"].astype(np.uint64)[rows] << 32 | prefixes
        order, is_start = suffixes.sort(suffixes.at(rows, offsets), bucket_keys)
        doc_ids, (starts, sizes) = segments["doc"][rows[order]], find_runs(is_start)
        duplicates = np.sort(
            order[doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)]
        )
        run_starts, counts = find_runs(
            mark_run_starts(rows[duplicates], duplicates - np.arange(len(duplicates)))
        )
        verdicts = _build_records(
            VERDICT_DTYPE,
            segments.take(rows[duplicates[run_starts]]),
            windows=counts,
            like=SEEN_EARLIER,
        )
        verdicts["start"] += offsets[duplicates[run_starts]]
        return verdicts
