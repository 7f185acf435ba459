"""Tests for nearest-neighbour search with the permutation index, checked against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.llm import neighbours, queries
from ordermill.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import COLLIDING_COLUMNS
from tests.support import snapshot_folder, table, collect_sorted


def make_embeddings(spark, rows):
    embeddings_df = table(spark, "vec_id long, embedding array<double>", rows)
    return embeddings_df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra")))


def recall(results_df, vectors: dict) -> float:
    actual = {(row.query_id, row.vec_id): row.score for row in results_df.collect()}
    expected = {
        (query_id, vec_id): score
        for query_id in vectors
        if query_id % 50 == 0
        for vec_id, score in brute_force.nearest_neighbours(vectors, query_id, 5)
    }
    assert len(actual) == len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )
    return len(actual.keys() & expected.keys()) / len(expected)


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    prefixes = np.array([rng.permutation(12)[:4] for _ in range(30)])
    query = np.array([13, 2, 7, 0, 5, 11])

    def get_pivot_ranks(prefix) -> np.ndarray:
        return np.array(
            [
                list(prefix).index(pivot) if pivot in prefix else len(query)
                for pivot in range(14)
            ]
        )

    expected = [
        np.abs(get_pivot_ranks(prefix) - get_pivot_ranks(query)).sum()
        for prefix in prefixes
    ]
    assert neighbours.InvertedIndex(prefixes).footrule(query).tolist() == expected


def test_recall_on_random_vectors(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(12_000, 64))))
    embeddings_df = materialize(make_embeddings(spark, vectors.items()))
    assert (
        recall(
            neighbours.search(
                neighbours.build_index(embeddings_df),
                embeddings_df.filter("vec_id % 50 = 0"),
                5,
            ),
            vectors,
        )
        >= 0.95
    )


def test_recall_on_snapshot_embeddings(spark):
    embeddings = pq.read_table(f"{snapshot_folder('sf0.1')}/embeddings.parquet")
    vectors = dict(
        zip(
            embeddings["vec_id"].to_pylist(),
            embeddings["embedding"].to_pylist(),
            strict=True,
        )
    )
    assert (
        recall(queries.nearest_neighbours(spark, snapshot_folder("sf0.1")), vectors)
        >= 0.95
    )


def test_ties_are_broken_by_smallest_id_across_shards(spark):
    embeddings_df = make_embeddings(
        spark,
        [
            (n, [1.0, 2.0] if n % 3 == 0 else [math.cos(n), math.sin(n)])
            for n in range(3000)
        ],
    )
    results_df = neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id = 6"),
        4,
        vectors_per_shard=1000,
    )
    assert collect_sorted(results_df, "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1e300, 0.0]),
        (11, [3.0, 4.0]),
        (11, [3.0, 4.0]),
        (12, [-1e-300]),
    ]
    embeddings_df = make_embeddings(
        spark, [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows]
    )
    index = neighbours.build_index(embeddings_df)
    assert collect_sorted(neighbours.search(index, embeddings_df, 5)) == [
        (10, 1, 11, pytest.approx(0.6)),
        (10, 2, 12, -1),
        (11, 1, 10, pytest.approx(0.6)),
        (11, 2, 12, pytest.approx(-0.6)),
        (12, 1, 11, pytest.approx(-0.6)),
        (12, 2, 10, -1),
    ]
    empty_df = make_embeddings(spark, [])
    assert neighbours.search(index, empty_df, 5).isEmpty()
    assert neighbours.search(
        neighbours.build_index(empty_df), embeddings_df, 5
    ).isEmpty()
