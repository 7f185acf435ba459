"""Pack documents into training sequences using hierarchical best-fit bin packing.

Partitions of bounded size are packed with best-fit decreasing. Nearly full bins become final sequences. Underfilled
bins become the items of the next level, which has fewer partitions, until the remaining items fit in one partition.
Only item ids and lengths pass through the levels; token ids are shuffled once.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import lengths_to_bounds, concat_ranges
from ordermill.llm.texts import to_binary_array
from ordermill.llm.tokens import map_tokens
from ordermill.sources.scratch import materialize

CONTEXT_LENGTH = 2048
ITEMS_PER_PARTITION = 200_000
FULL_BIN_THRESHOLD = 0.995
# Stop when a level merges less than this fraction of its items: the rest are too large to combine.
MIN_IMPROVEMENT = 0.001


def tokenize_and_split(
    docs: DataFrame,
    context: int = CONTEXT_LENGTH,
    eos_token_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split it into pieces of at most ``context`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). Only documents longer than
    ``context`` are split: the first piece holds the remainder and all others are full. Null or empty text produces the
    single token ``eos_token_id``. A null ``doc_id`` is preserved, and duplicate rows produce duplicate pieces.
    """
    if context < 1:
        raise ValueError("A sequence holds at least one token.")

    def split_into_pieces(
        batch: pa.RecordBatch, token_ids: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        num_full_pieces, remainders = np.divmod(np.diff(bounds), context)
        doc_indices = np.repeat(np.arange(len(num_full_pieces)), num_full_pieces + 1)
        piece_indices = concat_ranges(
            np.zeros_like(num_full_pieces), num_full_pieces + 1
        )
        ends = remainders[doc_indices] + 1 + piece_indices * context
        lengths = np.minimum(ends, context)
        encoded_ids = to_binary_array(
            np.insert(token_ids, bounds[1:], eos_token_id).astype("<u4"),
            4 * lengths_to_bounds(lengths),
        )
        columns = [
            batch["doc_id"].take(doc_indices),
            piece_indices.astype(np.int32),
            ends - lengths,
            lengths,
            encoded_ids.cast(pa.binary()),
        ]
        return pa.record_batch(
            columns, names=["doc_id", "piece", "start", "length", "ids"]
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_tokens(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        split_into_pieces,
        schema,
        tokenizer_file,
    )


def pack_pieces(
    pieces: DataFrame,
    context: int = CONTEXT_LENGTH,
    items_per_partition: int = ITEMS_PER_PARTITION,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming for as few gapless sequences as possible.

    Only ``length`` is read, and it must be between 1 and ``context``. Existing ``sequence_id`` and ``offset`` columns
    are replaced; all others are preserved. Duplicate rows are placed separately, length ties follow input order, and
    empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed_pieces = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("item"), F.struct("*").alias("piece")
        )
    )
    assignments = _assign_bins(
        indexed_pieces.selectExpr("item", "bigint(piece.length) AS size"),
        context,
        items_per_partition,
    )
    packed_pieces = indexed_pieces.join(assignments.hint("shuffle_hash"), "item")
    return packed_pieces.select("piece.*", F.col("bin").alias("sequence_id"), "offset")


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id`` with ``length``, concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_parts)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _assign_bins(items: DataFrame, context: int, items_per_partition: int) -> DataFrame:
    """Return each ``item`` with its final ``bin`` and ``offset``. A bin is identified by the id of its first item."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = table["item"].to_numpy()
        sizes = table["size"].fill_null(0).to_numpy()
        if sizes[-1] < 1 or sizes[0] > context:
            raise ValueError(f"Every piece needs a length from 1 to {context}.")
        bin_indices, offsets = best_fit(sizes, context)
        bin_loads = np.bincount(bin_indices, sizes, len(sizes)).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bin_indices],
                "offset": offsets,
                "fill": bin_loads,
            }
        )

    num_items = items.count()
    num_partitions = max(1, math.ceil(num_items / items_per_partition))
    assignments = materialize(
        items.withColumn(
            "partition",
            F.pmod(F.xxhash64("item", F.lit(num_items)), F.lit(num_partitions)),
        )
        .groupBy("partition")
        .applyInArrow(pack_partition, "item long, bin long, offset long, fill long")
    )
    underfilled_bins = assignments.filter(
        f"item = bin AND fill < {FULL_BIN_THRESHOLD * context}"
    ).selectExpr("item", "fill AS size")
    if (
        num_partitions == 1
        or underfilled_bins.count() > (1 - MIN_IMPROVEMENT) * num_items
    ):
        return assignments.drop("fill")
    merged_bins = _assign_bins(underfilled_bins, context, items_per_partition).toDF(
        "bin", "outer_bin", "outer_offset"
    )
    return assignments.join(merged_bins, "bin", "left").selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(outer_offset, 0) AS offset",
    )


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items in order into the fullest bin that fits. Return each item's bin (its first item index) and offset."""
    bin_indices, offsets = [], []
    free_capacities: list[int] = []
    bins_by_free_capacity = defaultdict(list)
    for item_index, size in enumerate(sizes.tolist()):
        best_fit_index = bisect_left(free_capacities, size)
        if best_fit_index == len(free_capacities):
            bin_index, free_capacity = item_index, capacity
        else:
            free_capacity = free_capacities[best_fit_index]
            bin_index = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_index]
        bin_indices.append(bin_index)
        offsets.append(capacity - free_capacity)
        if remaining := free_capacity - size:
            if not bins_by_free_capacity[remaining]:
                insort(free_capacities, remaining)
            bins_by_free_capacity[remaining].append(bin_index)
    return np.array(bin_indices, dtype=np.int64), np.array(offsets, dtype=np.int64)
