"""Set similarity joins: find members of a group that share two or more items, with Jaccard similarity of at least 0.5.

Frequent items make the number of similar pairs quadratic in the group size, so they are never fully enumerated:

* Members with identical sets are deduplicated into one *profile*, identified by the smallest member ID.
* Small profiles are bucketed by subset. Counting only that subset, all profiles of one size in a bucket are equally
  similar, so each is linked to the first few only. This preserves both best matches and connectivity.
* Larger profiles, which are seldom similar, are joined on signatures of their rarest items and then verified. In hot
  buckets, near-duplicates are likewise reduced to a few representatives, and a tiled join distributes the remainder.
* Profiles too large to hold in an array are joined on a prefix of their rarest items by :mod:`.large_sets`.

A set has many join keys, but few *prefix items* (``lead``): items that can be the rarest one a similar pair shares. So
it is shuffled once per prefix item, and the keys starting with that item are generated only in the task that joins them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import large_sets
from ordermill.operators.components import connected_components
from ordermill.operators.joins import (
    lookup_join,
    semi_join,
    bloom_prefilter,
    tiled_join,
    without,
)
from ordermill.operators.partitioning import repartition_for_fan_out
from ordermill.operators.ranking import first_per_group, top_per_group
from ordermill.session import run_concurrently, preferring
from ordermill.sources.scratch import materialize, materialize_all, result_of

# Maximum set sizes for enumerating all subsets, for using three-item signatures, and for storing a set as an array.
MAX_SMALL_SET_SIZE = 6
MAX_MEDIUM_SET_SIZE = 24
MAX_ARRAY_SIZE = 128
# Above this many sets, false positives from two-item signatures cost more than the extra signatures a third item adds.
FEW_SETS = 2_000_000
# A signature shared by more sets than this is treated as a hot key.
CROWD = 256
# Each prefix item of a set costs the square of the set's size. A task sorts about this much without spilling.
WORK_PER_TASK = 10_000_000
# A prefix item that costs more than this is skewed and is split across tasks.
BUSY_LEAD = 2 * WORK_PER_TASK

_SIMILARITY_CONDITION = "shared >= 2 AND 3 * shared >= size + other_size"
_SIZE_FILTER = "(other_size < size OR (other_size = size AND other < profile)) AND 2 * other_size >= size"
_JACCARD = "shared / (size + other_size - shared) AS jaccard"
_LINK_COLUMNS = ("group", "profile", "other", "shared", "size", "other_size")
_PREFIX_KEY = ("group", "lead")
# Lets Spark join two sides that are co-partitioned on a subset of the join keys without reshuffling on all of them.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class Profiles:
    """The distinct item sets of each group.

    Attributes:
        members: ``group``, ``member``, ``profile`` and the ``size`` of its set.
        shared_sets: ``group``, ``profile`` and ``size`` of the sets shared by multiple members.
        sets: ``group``, ``profile``, ``size`` and ``items`` as numeric IDs, rarest first, up to ``MAX_ARRAY_SIZE``.
        big_sets: the same with one ``item`` per row, for sets larger than half of ``MAX_ARRAY_SIZE``.
    """

    members: DataFrame
    shared_sets: DataFrame
    sets: DataFrame
    big_sets: DataFrame


def build_profiles(member_items: DataFrame) -> Profiles:
    """Build profiles from three columns: a group, a member and an item. Duplicate rows are ignored.

    Identical sets are detected by a 128-bit fingerprint, which can be aggregated incrementally for a set of any size.
    """
    deduplicated = materialize(member_items.toDF("group", "member", "name").distinct())
    item_counts = deduplicated.groupBy("name").count().orderBy("count", "name")
    fingerprint = F.expr(
        "struct(bit_xor(xxhash64(1, name)), bit_xor(xxhash64(2, name))) AS fingerprint"
    )
    item_ids, members = materialize_all(
        item_counts.select("name", F.monotonically_increasing_id().alias("item")),
        deduplicated.groupBy("group", "member")
        .agg(F.expr("int(count(*)) AS size"), fingerprint)
        .filter("size > 1"),
    )
    set_key = ["group", "size", "fingerprint"]
    profiles = materialize(
        members.groupBy(*set_key).agg(
            F.min("member").alias("profile"), F.count("*").alias("copies")
        )
    )

    def encode_profile_items(items_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
        encoded = lookup_join(items_df, item_ids, ["name"])
        return lookup_join(encoded, profiles_df, ["group", "profile"], "inner").select(
            "group", "profile", "size", "item"
        )

    profile_items = deduplicated.withColumnRenamed("member", "profile")
    sets = (
        encode_profile_items(
            profile_items, profiles.filter(f"size <= {MAX_ARRAY_SIZE}")
        )
        .groupBy("group", "profile", "size")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    large_profiles = profiles.filter(f"2 * size > {MAX_ARRAY_SIZE}")
    large_set_items = encode_profile_items(
        bloom_prefilter(profile_items, large_profiles.select("group", "profile")),
        large_profiles,
    )
    return Profiles(
        lookup_join(members, profiles, set_key).select(
            "group", "member", "profile", "size"
        ),
        profiles.filter("copies > 1").select("group", "profile", "size"),
        *materialize_all(sets, large_set_items),
    )


def find_nearest_neighbours(profiles: Profiles, n: int) -> DataFrame:
    """Return each member's exact ``n`` nearest neighbours, breaking ties by the smaller ``match``."""
    match_order = [F.desc("jaccard"), "match"]
    scored = _score_links(build_similarity_links(profiles, n + 1))
    top_links = top_per_group(
        scored, ["group", "profile"], [F.desc("jaccard"), "other"], n, "rank"
    ).drop("rank")
    self_links = profiles.shared_sets.selectExpr(
        "group", "profile", "profile AS other", "size AS shared", "1D AS jaccard"
    )
    representatives = top_per_group(
        profiles.members, ["group", "profile"], ["member"], n + 1, "rank"
    ).selectExpr("group", "profile AS other", "member AS match")
    candidates = lookup_join(
        top_links.unionByName(self_links), representatives, ["group", "other"], "inner"
    )
    top_candidates = (
        top_per_group(candidates, ["group", "profile"], match_order, n + 1, "rank")
        .groupBy("group", "profile")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, match, shared, jaccard))) AS offers"
            )
        )
    )
    neighbours_expr = f"posexplode(slice(filter(offers, offer -> offer.match <> member), 1, {n})) AS (place, offer)"
    return (
        lookup_join(profiles.members, top_candidates, ["group", "profile"], "inner")
        .selectExpr("group", "member", neighbours_expr)
        .selectExpr(
            "group",
            "member",
            "place + 1 AS rank",
            "offer.match",
            "offer.shared",
            "offer.jaccard",
        )
    )


def find_similar_members_approx(profiles: Profiles) -> DataFrame:
    """Find one match for nearly every member that has one, using far fewer links than :func:`find_nearest_neighbours`.

    The search is exact for pairs of sets of up to ``MAX_MEDIUM_SET_SIZE`` items. Pairs with a larger set use MinHash,
    with 98% recall at the similarity threshold and close to 100% above it.
    """
    sets = profiles.sets
    medium_sets = sets.filter(
        f"2 * size > {MAX_MEDIUM_SET_SIZE} AND 2 * size <= {MAX_ARRAY_SIZE}"
    )
    set_items = profiles.big_sets.union(
        medium_sets.select("group", "profile", "size", F.explode("items"))
    )
    links = _union_search_results(
        sets.sparkSession,
        lambda: _subset_links(sets, 2),
        lambda: _signature_links(sets.filter(f"size <= {MAX_MEDIUM_SET_SIZE}"), 2),
        lambda: _add_reverse_links(large_sets.find_similar_pairs_approx(set_items)),
    )
    # A subset link may underestimate a pair's overlap, but a profile's best link never does.
    best_links = first_per_group(
        links.selectExpr("*", _JACCARD),
        ["group", "profile"],
        [F.desc("jaccard"), "other"],
    )
    duplicate_members = profiles.members.filter("member <> profile")
    first_duplicates = first_per_group(
        duplicate_members, ["group", "profile"], ["member"]
    )
    singleton_links = without(
        best_links, profiles.shared_sets.select("group", "profile")
    )
    return (
        duplicate_members.selectExpr(
            "group",
            "member",
            "profile AS match",
            "bigint(size) AS shared",
            "1D AS jaccard",
        )
        .union(first_duplicates.selectExpr("group", "profile", "member", "size", "1D"))
        .union(singleton_links.select("group", "profile", "other", "shared", "jaccard"))
    )


def find_communities(profiles: Profiles) -> DataFrame:
    """Label each member that has a match with the smallest member ID and the size of its connected component."""
    links = build_similarity_links(profiles, 1)
    # Prefix node IDs with the length of the group name so that they cannot collide across groups.
    prefix = "length(group), ':', group"
    components = connected_components(
        links.selectExpr(f"concat({prefix}, profile)", f"concat({prefix}, other)")
    )
    members = profiles.members.withColumn("node", F.expr(f"concat({prefix}, profile)"))
    assignments = materialize(
        lookup_join(members, components, ["node"]).selectExpr(
            "group",
            "member",
            f"coalesce(substr(component, length(concat({prefix})) + 1), profile) AS community",
        )
    )
    sizes = (
        assignments.groupBy("group", "community")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup_join(assignments, sizes, ["group", "community"], "inner")


def build_similarity_links(profiles: Profiles, top_k: int) -> DataFrame:
    """Link each profile to similar ones, pruning a match only if ``top_k`` with smaller IDs are at least as similar."""
    return _union_search_results(
        profiles.sets.sparkSession,
        lambda: _subset_links(profiles.sets, top_k),
        lambda: _signature_links(profiles.sets, top_k),
        lambda: _add_reverse_links(
            large_sets.find_similar_pairs(profiles.big_sets, MAX_ARRAY_SIZE)
        ),
    )


def _union_search_results(
    spark: SparkSession, *searches: Callable[[], DataFrame]
) -> DataFrame:
    with preferring(spark, _COPARTITIONED_JOIN_CONF):
        results = run_concurrently(
            spark, *(partial(result_of, spark, search) for search in searches)
        )
    return reduce(DataFrame.unionByName, results)


def _explode_prefix_items(sets: DataFrame, min_overlap_expr: str) -> DataFrame:
    """Emit one row per set and prefix item (``lead``): an item that can be the rarest in the ``needed`` overlap."""
    with_min_overlap = sets.selectExpr("*", f"int({min_overlap_expr}) AS needed")
    return with_min_overlap.selectExpr(
        "*", "explode(slice(items, 1, size - needed + 1)) AS lead"
    )


def _partition_join_sides(*sides: DataFrame) -> Iterator[list[DataFrame]]:
    """Split prefix-exploded join sides into independently joinable batches, adding ``rest``: the items after ``lead``.

    The first batch is partitioned by prefix item. Skewed ones form a second, which the join shuffles on its finer keys.
    """

    def repartition_with_suffix(
        df: DataFrame, min_partitions: int, *keys: str
    ) -> DataFrame:
        suffix = F.expr("slice(items, int(array_position(items, lead)) + 1, size)")
        return repartition_for_fan_out(df, *keys, at_least=min_partitions).withColumn(
            "rest", suffix
        )

    work_by_key = materialize(
        reduce(DataFrame.unionByName, sides)
        .groupBy(*_PREFIX_KEY)
        .agg(F.expr("sum(size * size) AS work"))
    )
    total_work, max_work = work_by_key.selectExpr(
        "nvl(sum(work), 0)", "nvl(max(work), 0)"
    ).first()
    min_partitions = math.ceil(total_work / WORK_PER_TASK)
    skewed_keys = work_by_key.filter(f"work > {BUSY_LEAD}").select(*_PREFIX_KEY)
    if max_work <= BUSY_LEAD:
        yield [
            repartition_with_suffix(side, min_partitions, *_PREFIX_KEY)
            for side in sides
        ]
    else:
        yield [
            repartition_with_suffix(
                without(side, F.broadcast(skewed_keys)), min_partitions, *_PREFIX_KEY
            )
            for side in sides
        ]
        yield [
            repartition_with_suffix(
                semi_join(side, F.broadcast(skewed_keys)), 0, "profile"
            )
            for side in sides
        ]


def _subset_links(sets: DataFrame, top_k: int) -> DataFrame:
    """Link each small profile to the first ``top_k`` similar profiles of every size in each of its subset buckets."""
    prefixes = _explode_prefix_items(
        sets.filter(F.col("size") <= MAX_SMALL_SET_SIZE), "greatest(2, ceil(size / 2))"
    )
    return reduce(
        DataFrame.unionByName,
        (
            _join_on_subsets(batch, top_k)
            for (batch,) in _partition_join_sides(prefixes)
        ),
    )


def _join_on_subsets(prefixes: DataFrame, top_k: int) -> DataFrame:
    # xxhash64 skips nulls, so a subset has the same fingerprint regardless of its items' positions in a set.
    masked_items = ", ".join(
        f"if(getbit(mask, {index}) = 1, rest[{index}], NULL)"
        for index in range(MAX_SMALL_SET_SIZE - 1)
    )
    fingerprint = {
        f"bucket_{seed}": F.expr(f"xxhash64({seed}, group, lead, {masked_items})")
        for seed in (1, 2)
    }
    join_keys = [*fingerprint, *_PREFIX_KEY]
    subsets = (
        prefixes.withColumn(
            "mask", F.expr("explode(sequence(1, shiftleft(1, size(rest)) - 1))")
        )
        .withColumn("shared", F.expr("bigint(bit_count(mask) + 1)"))
        .filter("2 * shared >= size")
        .withColumns(fingerprint)
    )
    representatives = top_per_group(
        subsets.select(*join_keys, "size", "profile"),
        [*join_keys, "size"],
        ["profile"],
        top_k,
        "rank",
    )
    candidates = representatives.selectExpr(
        *join_keys, "profile AS other", "size AS other_size"
    )
    return (
        subsets.join(candidates.hint("merge"), join_keys)
        .filter(f"profile <> other AND {_SIMILARITY_CONDITION}")
        .select(*_LINK_COLUMNS)
    )


def _prefixes_for_size_tier(
    sets: DataFrame, lower_bound: int, largest: int, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the larger and smaller sides' prefixes for pairs whose larger set's size is in ``(lower_bound, largest]``."""
    tier_sets = sets.filter(f"size <= {largest}").withColumn("width", F.lit(width))
    return (
        _explode_prefix_items(
            tier_sets.filter(f"size > {lower_bound}"), "ceil(size / 2)"
        ),
        _explode_prefix_items(
            tier_sets.filter(f"2 * size > {lower_bound}"),
            f"ceil((size + greatest(size, {lower_bound + 1})) / 3)",
        ),
    )


def _generate_signatures(prefixes: DataFrame, max_width: int) -> DataFrame:
    """Generate every signature that starts with a set's prefix item.

    If two sets must share ``k`` items, the ``width`` rarest of those are followed by ``k - width`` more in both. So
    it is enough to join on combinations of ``width`` items that exclude each set's ``k - width`` most frequent.
    ``rest`` holds the items that follow a signature.
    """
    signatures = prefixes.withColumn("signature", F.xxhash64(*_PREFIX_KEY))
    column_updates = {
        "signature": F.expr("xxhash64(signature, item)"),
        "rest": F.expr("if(item IS NULL, rest, slice(rest, place + 2, size))"),
    }
    for length in range(2, max_width + 1):
        next_items = f"if(width < {length}, array(bigint(NULL)), slice(rest, 1, size(rest) - needed + {length}))"
        signatures = signatures.selectExpr(
            "*", f"posexplode({next_items}) AS (place, item)"
        )
        signatures = signatures.withColumns(column_updates).drop("place", "item")
    return signatures.drop("width", "needed")


def _signature_links(sets: DataFrame, top_k: int) -> DataFrame:
    """Link pairs of similar profiles whose larger set exceeds ``MAX_SMALL_SET_SIZE``."""
    width = 2 if sets.count() <= FEW_SETS else 3
    tiers = _prefixes_for_size_tier(
        sets, MAX_SMALL_SET_SIZE, MAX_MEDIUM_SET_SIZE, width
    ), _prefixes_for_size_tier(sets, MAX_MEDIUM_SET_SIZE, MAX_ARRAY_SIZE, 2)
    batches = _partition_join_sides(
        *(DataFrame.unionByName(*side) for side in zip(*tiers, strict=True))
    )
    links = (
        _join_on_signatures(
            _generate_signatures(larger, width),
            _generate_signatures(smaller, width),
            top_k,
        )
        for larger, smaller in batches
    )
    return reduce(DataFrame.unionByName, links)


def _join_on_signatures(larger: DataFrame, smaller: DataFrame, top_k: int) -> DataFrame:
    """Link similar profiles that share a signature.

    A pair joins on its rarest shared items, so any remaining overlap is in both ``rest`` arrays. Profiles with the same
    size and ``rest`` are therefore interchangeable in a bucket, and hot buckets keep only the first ``top_k`` as candidates.
    """
    join_keys = ["signature", *_PREFIX_KEY]
    other_cols = [
        *join_keys,
        "profile AS other",
        "size AS other_size",
        "items AS other_items",
    ]

    hot_keys = materialize(
        smaller.groupBy(*join_keys)
        .count()
        .filter(f"count > {CROWD}")
        .select("signature")
    )
    non_skewed = (
        smaller if (no_hot_keys := hot_keys.isEmpty()) else without(smaller, hot_keys)
    )
    links = _add_reverse_links(
        _filter_similar_pairs(
            larger.join(
                non_skewed.selectExpr(*other_cols).hint("merge"), join_keys
            ).filter(_SIZE_FILTER)
        )
    )
    if no_hot_keys:
        return links

    skewed = materialize(semi_join(larger.unionByName(smaller), hot_keys).distinct())
    representatives = materialize(
        top_per_group(skewed, [*join_keys, "size", "rest"], ["profile"], top_k, "rank")
    )
    candidate_pairs = tiled_join(
        skewed, representatives.selectExpr(*other_cols), join_keys, "other"
    ).filter("profile <> other")
    return links.unionByName(_filter_similar_pairs(candidate_pairs).distinct())


def _filter_similar_pairs(candidate_pairs: DataFrame) -> DataFrame:
    overlap = F.expr("bigint(size(array_intersect(items, other_items)))")
    return (
        candidate_pairs.withColumn("shared", overlap)
        .filter(_SIMILARITY_CONDITION)
        .select(*_LINK_COLUMNS)
    )


def _add_reverse_links(pairs: DataFrame) -> DataFrame:
    both_directions = (
        "stack(2, profile, size, other, other_size, other, other_size, profile, size)"
    )
    return pairs.selectExpr(
        "group", "shared", f"{both_directions} AS (profile, size, other, other_size)"
    )


def _score_links(links: DataFrame) -> DataFrame:
    deduplicated = links.groupBy("group", "profile", "other", "size", "other_size").agg(
        F.max("shared").alias("shared")
    )
    return deduplicated.selectExpr("group", "profile", "other", "shared", _JACCARD)
