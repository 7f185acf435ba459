"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots, since similar vectors rank the pivots similarly.
The index is hash-partitioned into evenly sized shards, each with a posting list per pivot. A query reads the lists for
its own pivots, ranks the shard by Spearman's footrule distance, and reranks the top candidates by exact cosine.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import lengths_to_bounds, concat_ranges
from ordermill.operators.partitioning import (
    repartition_for_fan_out,
    ensure_scan_parallelism,
)
from ordermill.operators.ranking import top_per_group
from ordermill.sources.scratch import materialize

NUM_PIVOTS = 4096
INDEX_PREFIX_LENGTH = 64
QUERY_PREFIX_LENGTH = 128
VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 8192
INITIAL_RERANK_BATCH_SIZE = 256
MATMUL_BATCH_ROWS = 512


class PermutationIndex(NamedTuple):
    """Broadcast L2-normalised ``pivots``, and ``entries`` with ``vec_id``, ``embedding`` and permutation ``prefix``."""

    pivots: Broadcast
    entries: DataFrame


def build_index(
    vectors: DataFrame,
    num_pivots: int = NUM_PIVOTS,
    prefix_length: int = INDEX_PREFIX_LENGTH,
) -> PermutationIndex:
    """Index rows of ``vec_id`` and ``embedding``, sampling up to ``num_pivots`` of them by hash as pivots.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros or contains a null or non-finite
    component. Vectors of different lengths are compared as if zero-padded.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    sample = (
        valid_vectors.orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(num_pivots)
        .toArrow()["embedding"]
    )
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(
        _l2_normalise(_to_scaled_matrix(sample.combine_chunks()))
    )
    return PermutationIndex(
        broadcast_pivots,
        materialize(
            _with_prefix(
                ensure_scan_parallelism(valid_vectors), broadcast_pivots, prefix_length
            )
        ),
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    vectors_per_shard: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``. ``queries`` has
    the same schema and validity rules as the indexed vectors. A query never matches its own id, ties go to the smaller
    id, and duplicate rows count once. The result is empty if either input is empty.
    """
    prepared_queries = materialize(
        _with_prefix(
            _filter_valid_vectors(queries).distinct(), index.pivots, QUERY_PREFIX_LENGTH
        )
    )
    num_shards = max(1, math.ceil(index.entries.count() / vectors_per_shard))
    num_blocks = max(1, math.ceil(prepared_queries.count() / QUERIES_PER_BLOCK))

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        keyed = df.withColumn(
            partition_col, F.pmod(F.hash("vec_id"), F.lit(num_partitions))
        )
        keyed = keyed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return repartition_for_fan_out(keyed, "shard", "block").groupBy(
            "shard", "block"
        )

    candidates = (
        partition_and_replicate(index.entries, "shard", num_shards, "block", num_blocks)
        .cogroup(
            partition_and_replicate(
                prepared_queries, "block", num_blocks, "shard", num_shards
            )
        )
        .applyInArrow(
            lambda shard, query_block: _search_shard(shard, query_block, k),
            "query_id long, vec_id long, score double",
        )
    )
    nearest = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    all_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    return typed_vectors.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x <> 0)"
    )


def _to_scaled_matrix(vectors: pa.Array, width: int = 1) -> np.ndarray:
    """Stack vectors, zero-padded to at least ``width``. Power-of-two scaling avoids overflow and preserves cosines."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _with_prefix(
    vectors: DataFrame, broadcast_pivots: Broadcast, max_length: int
) -> DataFrame:
    def add_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = broadcast_pivots.value
        prefix_length = min(max_length, len(pivots))
        width = pivots.shape[1]
        for batch in batches if prefix_length else ():
            for start in range(0, len(batch), MATMUL_BATCH_ROWS):
                rows = batch.slice(start, MATMUL_BATCH_ROWS)
                distances = (
                    -_l2_normalise(_to_scaled_matrix(rows["embedding"], width))[
                        :, :width
                    ]
                    @ pivots.T
                )
                nearest = np.sort(
                    np.argpartition(distances, prefix_length - 1, axis=1)[
                        :, :prefix_length
                    ],
                    axis=1,
                )
                order = np.argsort(
                    np.take_along_axis(distances, nearest, 1), axis=1, kind="stable"
                )
                prefixes = np.take_along_axis(nearest, order, 1).astype(np.int32)
                yield rows.append_column("prefix", pa.array(list(prefixes)))

    return vectors.mapInArrow(
        add_prefix, "vec_id long, embedding array<double>, prefix array<int>"
    )


class InvertedIndex:
    """Posting lists that map each pivot to the vectors whose prefix contains it and its position in that prefix."""

    def __init__(self, prefixes: np.ndarray):
        self._count, self._length = prefixes.shape
        self._vectors, self._positions = np.divmod(
            np.argsort(prefixes, axis=None, kind="stable"), self._length
        )
        self._bounds = lengths_to_bounds(np.bincount(prefixes.ravel()))

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to ``prefix``. Missing pivots rank just after the longer prefix."""
        missing_rank = max(len(prefix), self._length)
        starts = self._bounds.take(prefix, mode="clip")
        lengths = self._bounds.take(prefix + 1, mode="clip") - starts
        postings = concat_ranges(starts, lengths)
        overlap_weights = missing_rank - np.maximum(
            self._positions[postings], np.repeat(np.arange(len(prefix)), lengths)
        )
        disjoint_distance = (missing_rank - np.arange(len(prefix))).sum() + (
            missing_rank - np.arange(self._length)
        ).sum()
        return disjoint_distance - 2 * np.bincount(
            self._vectors[postings], overlap_weights, self._count
        ).astype(np.int64)


def _search_shard(shard: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    """Rerank candidates in footrule order, doubling the batch size until a batch leaves the top ``k`` unchanged."""
    query_ids = []
    neighbour_ids = []
    neighbour_scores = []
    if len(shard) and len(query_block):
        vec_ids, first_indices = np.unique(
            shard["vec_id"].to_numpy(), return_index=True
        )
        shard = shard.take(first_indices)
        inverted_index = InvertedIndex(np.stack(shard["prefix"].to_numpy()))
        vectors = _to_scaled_matrix(shard["embedding"].combine_chunks())
        queries = _to_scaled_matrix(
            query_block["embedding"].combine_chunks(), vectors.shape[1]
        )
        norms = np.linalg.norm(vectors, axis=1)
        for query_id, query, prefix in zip(
            query_block["vec_id"].to_pylist(), queries, query_block["prefix"].to_numpy()
        ):
            distances = inverted_index.footrule(prefix)
            order = np.argsort(
                distances.astype(np.min_scalar_type(distances.max())), kind="stable"
            )
            order = order[vec_ids[order] != query_id]
            top_k, scores, cursor = order[:0], np.empty(0), 0
            while cursor < len(order):
                batch = order[cursor : max(2 * cursor, INITIAL_RERANK_BATCH_SIZE, k)]
                dot_products = (vectors[batch] * query[: vectors.shape[1]]).sum(axis=1)
                cosines = dot_products / (norms[batch] * np.linalg.norm(query))
                candidates = np.concatenate([top_k, batch])
                scores = np.concatenate([scores, cosines])
                top_positions = np.lexsort((candidates, -scores))[:k]
                cursor = (
                    cursor + len(batch)
                    if top_positions.max() >= len(top_k)
                    else len(order)
                )
                top_k = candidates[top_positions]
                scores = scores[top_positions]
            query_ids += [query_id] * len(top_k)
            neighbour_ids += vec_ids[top_k].tolist()
            neighbour_scores += scores.tolist()
    return pa.table(
        {
            "query_id": np.int64(query_ids),
            "vec_id": np.int64(neighbour_ids),
            "score": np.float64(neighbour_scores),
        }
    )
