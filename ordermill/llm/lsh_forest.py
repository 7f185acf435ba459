"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures.

Each tree sorts the documents by a different band of their signatures. Similar documents share a long prefix in some
tree and therefore sort close together. Each document's prefix is shortened until its bucket has enough neighbours, so
dense regions use long prefixes and sparse regions short ones. All trees are built in one range-partitioned sort, which
can split a bucket of any size across tasks.

Sketches are compared only between nearby rows, but in an oversized bucket two similar documents may sort far apart.
All rows in such a bucket are therefore linked without comparison, which costs one link per row and defers their pairs
to exact verification.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import mark_run_starts, concat_ranges, find_runs
from ordermill.llm.texts import Texts
from ordermill.operators.components import to_star_edges
from ordermill.sources.scratch import materialize

NUM_TREES = 20
MAX_DEPTH = 8
MIN_DEPTH = 3
NUM_NEIGHBOURS = 8
SIGNATURE_LENGTH = NUM_TREES * MAX_DEPTH
# Drop a candidate only if its sketch mismatches are this many standard deviations above the mean at the threshold.
SKETCH_MARGIN = 5.5

_LINKS_AND_BOUNDARIES_SCHEMA = "doc_id long, other_id long, key binary, sketch binary"


def build_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the low two bits of each MinHash value into a sketch, used in every tree to filter out false positives."""
    return np.bitwise_or.reduce(
        (signatures.reshape(-1, SIGNATURE_LENGTH // 4, 4) & 3)
        << np.uint8([0, 2, 4, 6]),
        axis=2,
    )


def find_candidate_links(signatures_df: DataFrame, threshold: float) -> DataFrame:
    """Return links with the same connected components as the full set of candidate pairs.

    ``signatures_df`` contains ``doc_id``, ``signature`` and ``sketch``. A pair with similarity ``s`` shares no prefix
    of length ``MIN_DEPTH`` with probability ``(1 - s**3)**20``, or 6e-7 at 0.8. Every pair that does share one is
    connected, regardless of bucket size, unless its own sketches rule it out.
    """
    mismatch_rate = 0.75 * (1 - threshold)
    max_mismatches = SIGNATURE_LENGTH * mismatch_rate + SKETCH_MARGIN * math.sqrt(
        SIGNATURE_LENGTH * mismatch_rate * (1 - mismatch_rate)
    )

    def link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield links within a sorted partition, then its boundary rows, whose buckets may span partitions."""
        column_names = ["doc_id", "other_id", "key", "sketch"]
        head_rows = []
        rows = None
        for batch in batches:
            rows = (
                batch
                if rows is None
                else pa.concat_batches([rows[-NUM_NEIGHBOURS:], batch])
            )
            if len(head_rows) < NUM_NEIGHBOURS:
                head_rows = rows[:NUM_NEIGHBOURS]
            keys = Texts.of(rows["key"]).data.reshape(-1, MAX_DEPTH + 1)
            left_indices, right_indices = find_neighbour_pairs(keys)
            sketches = Texts.of(rows["sketch"]).data.reshape(len(keys), -1)
            diff_bits = sketches[left_indices] ^ sketches[right_indices]
            is_similar = (
                np.bitwise_count((diff_bits | diff_bits >> 1) & 0b01010101).sum(axis=1)
                <= max_mismatches
            )
            pairs = np.hstack(
                [
                    (left_indices[is_similar], right_indices[is_similar]),
                    link_oversized_buckets(keys),
                ]
            )
            doc_ids, other_ids = to_star_edges(*rows["doc_id"].to_numpy()[pairs])
            nulls = pa.nulls(len(doc_ids), rows["key"].type)
            yield pa.record_batch(
                [doc_ids, other_ids, nulls, nulls], names=column_names
            )
        if rows is not None:
            boundary_rows = pa.concat_batches([head_rows, rows[-NUM_NEIGHBOURS:]])
            yield pa.record_batch(
                [
                    boundary_rows["doc_id"],
                    boundary_rows["doc_id"],
                    boundary_rows["key"],
                    boundary_rows["sketch"],
                ],
                names=column_names,
            )

    key_expr = f"concat(unhex(hex(tree)), substring(signature, tree * {MAX_DEPTH} + 1, {MAX_DEPTH})) AS key"
    within_partition_df = materialize(
        signatures_df.selectExpr(
            "doc_id",
            "signature",
            "sketch",
            f"explode(sequence(0, {NUM_TREES - 1})) AS tree",
        )
        .selectExpr(key_expr, "hash(doc_id, tree) AS tie", "doc_id", "sketch")
        .repartitionByRange("key", "tie")
        .sortWithinPartitions("key", "tie")
        .mapInArrow(link_neighbours, _LINKS_AND_BOUNDARIES_SCHEMA)
    )
    cross_partition_df = (
        within_partition_df.filter("key IS NOT NULL")
        .distinct()
        .repartition(F.substring("key", 1, MIN_DEPTH + 1))
        .sortWithinPartitions("key")
        .mapInArrow(link_neighbours, _LINKS_AND_BOUNDARIES_SCHEMA)
    )
    return (
        within_partition_df.union(cross_partition_df)
        .filter("key IS NULL")
        .select("doc_id", "other_id")
    )


def link_oversized_buckets(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking consecutive rows in each bucket with more than ``NUM_NEIGHBOURS`` rows.

    ``keys`` must be sorted. A bucket holds the rows of one tree that share a prefix of length ``MIN_DEPTH``.
    """
    starts, sizes = find_runs(mark_run_starts(*keys[:, : MIN_DEPTH + 1].T))
    is_oversized = sizes > NUM_NEIGHBOURS
    left_indices = concat_ranges(starts[is_oversized], sizes[is_oversized] - 1)
    return left_indices, left_indices + 1


def find_neighbour_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of nearby rows where one row falls in the other's bucket.

    ``keys`` must be sorted, and each holds a tree id followed by MinHash values. A row's bucket is defined by the
    longest prefix it shares with ``NUM_NEIGHBOURS`` other rows, with a minimum length of ``MIN_DEPTH``.
    """
    prefix_lengths = (
        np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(
            axis=1, dtype=np.int8
        )
        - 1
    )
    window_prefix_lengths = sliding_window_view(
        np.pad(prefix_lengths, NUM_NEIGHBOURS), NUM_NEIGHBOURS
    ).min(axis=1)
    depths = sliding_window_view(window_prefix_lengths, NUM_NEIGHBOURS + 1).max(
        axis=1, initial=MIN_DEPTH
    )
    left_indices = []
    right_indices = []
    pair_prefix_lengths = prefix_lengths
    for offset in range(1, NUM_NEIGHBOURS + 1):
        left_indices.append(
            np.flatnonzero(
                pair_prefix_lengths >= np.minimum(depths[:-offset], depths[offset:])
            )
        )
        right_indices.append(left_indices[-1] + offset)
        pair_prefix_lengths = np.minimum(
            pair_prefix_lengths[:-1], prefix_lengths[offset:]
        )
    return np.concatenate(left_indices), np.concatenate(right_indices)
