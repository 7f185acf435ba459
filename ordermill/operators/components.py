"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.session import pickle_module_by_value
from ordermill.sources.scratch import materialize_iteration, materialize

pickle_module_by_value(__name__)

EDGES_PER_TASK = 500_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, identified by its smallest node.

    Edges are oriented from the larger node to the smaller. Each iteration applies pointer jumping, which halves long
    paths, then contracts the edges within each task into stars. Edges are repartitioned by their larger endpoint
    only, so the root of a giant component does not become a hot key.
    """
    edges = materialize(_contract_local_edges(edge_list.toDF("node", "parent")))
    while True:
        parents = edges.groupBy("node").agg(
            F.min("parent").alias("grandparent"), F.count("*").alias("parents")
        )
        with_grandparents = lookup_join(
            edges, parents.withColumnRenamed("node", "parent"), ["parent"]
        )
        multi_hop_nodes = with_grandparents.where("grandparent IS NOT NULL").select(
            "node"
        )
        if multi_hop_nodes.union(parents.where("parents > 1").select("node")).isEmpty():
            roots = edges.selectExpr("parent AS node", "parent").distinct()
            return edges.unionByName(roots).withColumnRenamed("parent", "component")
        compressed = with_grandparents.selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )
        edges = materialize_iteration(
            edges,
            _contract_local_edges(
                compressed.repartition(
                    math.ceil(edges.count() / EDGES_PER_TASK), "node"
                )
            ),
        )


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    flush_threshold = 2 * EDGES_PER_TASK

    def contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= flush_threshold:
                yield _to_star_edges_pandas(pd.concat(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges_pandas(pd.concat(buffer))

    return edges.mapInPandas(contract_batches, edges.schema)


def _to_star_edges_pandas(edges: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        dict(
            zip(
                ("node", "parent"),
                to_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy()),
            )
        )
    )


def to_star_edges(
    firsts: np.ndarray, seconds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``(firsts[i], seconds[i])`` to a minimal edge list with the same connectivity.

    Returns parallel arrays of non-root nodes and their roots. A root is the smallest node in its component.
    """
    codes, nodes = pd.factorize(np.concatenate([firsts, seconds]), sort=True)
    left, right = np.split(codes, 2)
    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    has_parent = root != node_indices
    return nodes[has_parent], nodes[root[has_parent]]
