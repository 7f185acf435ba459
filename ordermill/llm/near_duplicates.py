"""Cluster near-duplicate documents using a MinHash LSH forest, verifying every link on full shingle sets.

1. Documents with identical shingle sets are deduplicated to a single entry in the forest.
2. Candidate pairs and oversized buckets link the sets into candidate clusters (``family``). Only the texts of cluster
   members are shuffled.
3. Links are verified exactly within each cluster. This also recovers pairs missed in every tree because of an
   oversized bucket.
"""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import lsh_forest
from ordermill.llm.families import (
    SHINGLES_PER_TILE,
    verify_candidates,
    find_link_components,
    count_required_tiles,
)
from ordermill.llm.rows import drop_documents
from ordermill.llm.shingles import ShingleSets
from ordermill.llm.texts import Texts, map_texts
from ordermill.operators.joins import lookup_join, bloom_prefilter
from ordermill.sources.scratch import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def find_duplicate_components(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    width: int = SHINGLE_WORDS,
    tile: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Two documents are linked when the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. A text with fewer words forms a single shingle. A text that is null or has no words has no shingles
    and is never linked. A row with a null ``doc_id`` is also never linked and is kept. Duplicate rows get identical
    results, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("A similarity threshold lies above 0 and up to 1.")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    signature_schema = "n_shingles long, digest_high long, digest_low long, signature binary, sketch binary"
    signatures = materialize(
        map_texts(texts, partial(_compute_signatures, width=width), signature_schema)
    )
    distinct_sets = materialize(
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("doc_id", "n_shingles", "signature", "sketch")
            )
        )
    )
    candidate_clusters = find_link_components(
        lsh_forest.find_candidate_links(distinct_sets, threshold)
    ).toDF("doc_id", "family")
    shingle_sets = _attach_shingle_sets(
        texts,
        candidate_clusters.join(distinct_sets.select("doc_id", "n_shingles"), "doc_id"),
        width,
        tile,
    )
    components = verify_candidates(
        shingle_sets, Fraction(threshold).limit_denominator(10**6), tile
    )
    component_lookup = distinct_sets.select(
        *_DIGEST_COLUMNS, F.col("doc_id").alias("node")
    ).join(components, "node", "left")
    component_expr = "if(doc_id IS NULL, NULL, coalesce(component, node, doc_id))"
    return lookup_join(signatures, component_lookup, _DIGEST_COLUMNS).selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_expr} AS component_id",
        f"doc_id <=> {component_expr} AS kept",
    )


def deduplicate(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep all rows and columns of the lowest-id document in each component from :func:`find_duplicate_components`."""
    return drop_documents(
        docs, find_duplicate_components(docs, threshold, width).filter("NOT kept")
    )


def _compute_signatures(texts: Texts, width: int) -> list:
    shingle_sets = ShingleSets.of(texts, width)
    signatures = shingle_sets.min_hashes(lsh_forest.SIGNATURE_LENGTH)
    binary_columns = (
        list(map(bytes, matrix))
        for matrix in (signatures, lsh_forest.build_sketches(signatures))
    )
    return [np.diff(shingle_sets.bounds), *shingle_sets.digests(), *binary_columns]


def _attach_shingle_sets(
    texts: DataFrame, members: DataFrame, width: int, tile: int
) -> DataFrame:
    """Add each member's full set of ``shingles`` and the number of ``tiles`` its candidate cluster requires."""

    def compute_shingles(batch: Texts) -> list:
        shingles, bounds = ShingleSets.of(batch, width)
        return [np.diff(bounds), np.split(shingles, bounds[1:-1])]

    tile_counts = count_required_tiles(members, ["family"], tile, "tiles")
    members = materialize(
        lookup_join(members, tile_counts, ["family"]).drop("n_shingles")
    )
    member_texts = bloom_prefilter(texts, members.select("doc_id")).join(
        members, "doc_id"
    )
    shingle_sets = map_texts(
        member_texts, compute_shingles, "n_shingles long, shingles array<long>"
    )
    return materialize(shingle_sets.filter("n_shingles > 0"))
