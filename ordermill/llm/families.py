"""Exact Jaccard verification within families (candidate clusters) of shingle sets, at any family size.

A family that fits in one tile is verified by a single task. Larger families take three steps, each over bounded cells:

1. Hash-partition the family into tiles in two different ways, which connects most members into one large component.
2. Each member outside the largest component probes the tile with its best candidate, which connects smaller components.
3. Members probe every tile that may still contain a match. Shared boilerplate alone does not trigger a probe.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.shingles import ShingleSets
from ordermill.operators.components import connected_components
from ordermill.operators.joins import lookup_join, tiled_join
from ordermill.operators.partitioning import repartition_for_fan_out
from ordermill.sources.scratch import materialize, result_of

SHINGLES_PER_TILE = 1 << 20
# Each set counts as at least this many shingles, which also bounds the number of members per tile.
MIN_TILE_CAPACITY = 256

_TILE_KEYS = ["family", "tile"]
_SHINGLE_KEYS = ["family", "shingle"]
_TILE_PROBE_COLUMNS = [*_TILE_KEYS, "doc_id", "n_shingles"]
_CANDIDATE_CONDITION = "smallest <= largest AND lowest < rank"


def find_link_components(links_df: DataFrame) -> DataFrame:
    """Return the connected components (``node``, ``component``) of links produced by a Python UDF."""
    # Two Python UDFs in one stage would double an executor's Python workers and their memory usage.
    return connected_components(materialize(links_df))


def count_required_tiles(
    members: DataFrame, keys: Sequence[str], tile: int, name: str
) -> DataFrame:
    """Group by ``keys`` and count the tiles of ``tile`` shingles needed to hold ``n_shingles``, as column ``name``."""
    tile_count_expr = f"int(least(count(*), ceil(sum(greatest(n_shingles, {MIN_TILE_CAPACITY})) / {tile})))"
    return members.groupBy(*keys).agg(F.expr(tile_count_expr).alias(name))


def verify_candidates(
    sets_df: DataFrame, threshold: Fraction, tile: int = SHINGLES_PER_TILE
) -> DataFrame:
    """Return ``node`` and ``component`` for each set with Jaccard similarity >= ``threshold`` to another in its family.

    ``sets_df`` contains ``doc_id``, ``shingles``, ``n_shingles``, ``family`` (the family's smallest id) and ``tiles``
    (the family's tile count). Rows with the same ``doc_id`` form a single node with the union of their links.
    """
    replicated_df = sets_df.withColumn(
        "block", F.expr("explode(sequence(1, least(tiles, 2)))")
    )
    components_df = find_link_components(
        _link_cells(
            replicated_df.withColumn(
                "tile", F.expr("pmod(hash(doc_id, block), tiles)")
            ),
            threshold,
        )
    )
    multi_tile_df = sets_df.filter("tiles > 1").withColumn(
        "tile", F.expr("pmod(hash(doc_id), tiles)")
    )
    if multi_tile_df.isEmpty():
        return components_df
    for exhaustive in (False, True):
        tile_probes_df = result_of(
            sets_df.sparkSession,
            partial(
                _plan_tile_probes, multi_tile_df, components_df, threshold, exhaustive
            ),
        )
        if tile_probes_df.isEmpty():
            break
        components_df = find_link_components(
            components_df.union(
                _link_cells(
                    _build_comparison_cells(multi_tile_df, tile_probes_df, tile),
                    threshold,
                )
            )
        )
    return components_df


def _link_cells(cells: DataFrame, threshold: Fraction) -> DataFrame:
    def find_cell_links(cell: pa.Table) -> pa.Table:
        shingle_sets = cell["shingles"].combine_chunks()
        bounds = shingle_sets.offsets.to_numpy().astype(np.int64)
        pairs = ShingleSets(
            shingle_sets.flatten().to_numpy(), bounds - bounds[0]
        ).spanning_links(threshold)
        return pa.table(
            list(cell["doc_id"].to_numpy()[pairs.T]), names=["doc_id", "other_id"]
        )

    keys = (*_TILE_KEYS, "block")
    partitioned_df = repartition_for_fan_out(
        cells.select(*keys, "doc_id", "shingles"), *keys
    )
    return partitioned_df.groupBy(*keys).applyInArrow(
        find_cell_links, "doc_id long, other_id long"
    )


def _build_comparison_cells(
    members: DataFrame, tile_probes_df: DataFrame, tile: int
) -> DataFrame:
    """Build cells that each contain a probed tile's members and one block of the documents probing it."""
    block_counts_df = count_required_tiles(tile_probes_df, _TILE_KEYS, tile, "blocks")
    probe_docs_df = lookup_join(tile_probes_df, block_counts_df, _TILE_KEYS).join(
        members.select("doc_id", "shingles"), "doc_id"
    )
    tile_docs_df = lookup_join(members, block_counts_df, _TILE_KEYS, "inner")
    columns = (*_TILE_KEYS, "doc_id", "shingles")
    return probe_docs_df.selectExpr(
        *columns, "pmod(hash(doc_id, tile), blocks) AS block"
    ).union(
        tile_docs_df.selectExpr(*columns, "explode(sequence(0, blocks - 1)) AS block")
    )


def _plan_tile_probes(
    members: DataFrame, groups: DataFrame, threshold: Fraction, everywhere: bool
) -> DataFrame:
    ranks_df = materialize(_rank_components(members, groups))
    if ranks_df.filter("rank > family").isEmpty():
        return members.select(*_TILE_PROBE_COLUMNS).filter("false")
    ranked_df = members.join(ranks_df.drop("family"), "doc_id")
    postings_df = materialize(_build_postings(ranked_df))
    probes_df = _build_prefix_probes(
        ranked_df.filter("rank > family"), postings_df, threshold
    )
    return (
        _select_candidate_tiles(materialize(probes_df), postings_df)
        if everywhere
        else _select_best_tile(probes_df)
    )


def _rank_components(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each member its component's ``rank``.

    Higher ranks probe lower ones, so the largest component gets the lowest rank.
    """
    assignments_df = (
        members.select("family", "doc_id")
        .distinct()
        .join(groups.toDF("doc_id", "component"), "doc_id", "left")
    )
    assignments_df = assignments_df.withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    sizes_df = assignments_df.groupBy("family", "component").count()
    largest_component_df = sizes_df.groupBy("family").agg(
        F.expr("max_by(component, (count, component)) AS bulk")
    )
    rank_expr = "CASE component WHEN bulk THEN family WHEN family THEN bulk ELSE component END AS rank"
    return lookup_join(assignments_df, largest_component_df, ["family"]).selectExpr(
        "family", "doc_id", rank_expr
    )


def _build_postings(ranked_df: DataFrame) -> DataFrame:
    """Build an inverted index summarising the sets that contain each shingle in each tile.

    Rows hold the set count (``holders``), minimum set size (``smallest``) and rank range (``lowest``, ``highest``).
    """
    aggregations = (
        "count(*) AS holders",
        "min(n_shingles) AS smallest",
        "min(rank) AS lowest",
        "max(rank) AS highest",
    )
    return (
        repartition_for_fan_out(ranked_df, *_TILE_KEYS)
        .select(
            *_TILE_KEYS, "rank", "n_shingles", F.explode("shingles").alias("shingle")
        )
        .groupBy(*_TILE_KEYS, "shingle")
        .agg(*map(F.expr, aggregations))
    )


def _build_prefix_probes(
    probe_docs_df: DataFrame, postings_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Prefix-filter each set to the shingles that could be the rarest it shares with a matching set of lower rank.

    The overlap is then at most ``rest``, the length of the suffix starting at that shingle, which caps the other set's
    size at ``largest``. ``tile`` is the tile of the lowest-ranked set containing the shingle.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def apply_prefix_filter(members: pa.Table, shingle_stats: pa.Table) -> pa.Table:
        shingle_stats = shingle_stats.sort_by(
            [("holders", "descending"), ("shingle", "ascending")]
        )
        shingle_sets = members["shingles"].combine_chunks()
        shingle_indices = (
            pc.index_in(
                shingle_sets.flatten(), shingle_stats["shingle"].combine_chunks()
            )
            .fill_null(-1)
            .to_numpy()
        )
        packed_indices = np.sort(
            (pc.list_parent_indices(shingle_sets).to_numpy() << 32 | shingle_indices)[
                shingle_indices >= 0
            ]
        )
        doc_indices, shingle_indices = packed_indices >> 32, packed_indices & 0xFFFFFFFF
        max_overlap = np.arange(1, len(packed_indices) + 1) - np.searchsorted(
            doc_indices, doc_indices
        )
        size, rank = (
            members[name].to_numpy()[doc_indices] for name in ("n_shingles", "rank")
        )
        min_size, min_rank = (
            shingle_stats[name].to_numpy()[shingle_indices]
            for name in ("smallest", "lowest")
        )
        max_size = (numerator + denominator) * max_overlap // numerator - size
        is_candidate = (
            (denominator * max_overlap >= numerator * size)
            & (min_size <= max_size)
            & (min_rank < rank)
        )
        return pa.table(
            {
                name: members[name].take(doc_indices[is_candidate])
                for name in ("family", "doc_id", "n_shingles", "rank")
            }
            | {
                "shingle": shingle_stats["shingle"].take(shingle_indices[is_candidate]),
                "tile": shingle_stats["lowest_tile"].take(
                    shingle_indices[is_candidate]
                ),
            }
            | {"rest": max_overlap[is_candidate], "largest": max_size[is_candidate]}
        )

    shingle_stats_df = postings_df.groupBy(*_SHINGLE_KEYS).agg(
        F.sum("holders").alias("holders"),
        F.min("smallest").alias("smallest"),
        F.min("lowest").alias("lowest"),
        F.min_by("tile", "lowest").alias("lowest_tile"),
    )
    probe_shingles_df = postings_df.filter("highest > family").select(
        *_TILE_KEYS, "shingle"
    )
    shared_shingles_df = lookup_join(
        probe_shingles_df,
        shingle_stats_df.filter("holders > 1"),
        _SHINGLE_KEYS,
        "inner",
    )
    schema = "family long, doc_id long, n_shingles long, rank long, shingle long, tile int, rest long, largest long"
    grouped_docs, grouped_shingles = (
        repartition_for_fan_out(df, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for df in (probe_docs_df, shared_shingles_df)
    )
    return grouped_docs.cogroup(grouped_shingles).applyInArrow(
        apply_prefix_filter, schema
    )


def _select_best_tile(probes_df: DataFrame) -> DataFrame:
    return (
        probes_df.groupBy("family", "doc_id", "n_shingles")
        .agg(F.max_by("tile", "rest").alias("tile"))
        .select(*_TILE_PROBE_COLUMNS)
    )


def _select_candidate_tiles(probes_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    probe_bounds_df = probes_df.groupBy(*_SHINGLE_KEYS).agg(
        F.max("largest").alias("largest"), F.max("rank").alias("rank")
    )
    candidate_postings_df = (
        lookup_join(postings_df, probe_bounds_df, _SHINGLE_KEYS, "inner")
        .filter(_CANDIDATE_CONDITION)
        .drop("largest", "rank")
    )
    probe_side_df = probes_df.select(
        *_SHINGLE_KEYS, "doc_id", "n_shingles", "largest", "rank"
    )
    return (
        tiled_join(candidate_postings_df, probe_side_df, _SHINGLE_KEYS, "doc_id")
        .filter(_CANDIDATE_CONDITION)
        .select(*_TILE_PROBE_COLUMNS)
        .distinct()
    )
