"""Find pairs of large item sets with a Jaccard similarity of at least 0.5.

Input sets are rows of ``group``, ``profile``, ``size`` and ``item``, where rarer items have lower IDs. Output pairs
have ``group``, ``profile``, ``other``, ``shared``, ``size`` and ``other_size``. Each candidate pair is verified once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join, tiled_join, without
from ordermill.operators.partitioning import repartition_for_fan_out
from ordermill.sources.scratch import materialize

# A pair at the similarity threshold collides in at least one band with probability 1 - (1 - 2**-5)**128, about 98%.
BANDS = 128
HASHES_PER_BAND = 5
PARITY_WORDS = 16
# Each set is stored as arrays (slices), each covering a range of this many item IDs.
ITEMS_PER_SLICE = 1 << 16

_SET_COLUMNS = ["group", "profile", "size"]
_PAIR_COLUMNS = [*_SET_COLUMNS, "other", "other_size"]
_MIN_OVERLAP_EXPR = "ceil((size + other_size) / 3)"


def find_similar_pairs(sets: DataFrame, size_threshold: int) -> DataFrame:
    """Find all similar pairs whose larger set, ``profile``, has more than ``size_threshold`` items.

    Candidates come from prefix and positional filtering. The overlap must cover half of the larger set and two thirds
    of the smaller, so their prefixes of rarest items must share an item with enough items remaining in both sets.
    Each set also has a ``parity`` bitmap with one bit toggled per item. The Hamming distance between bitmaps is a lower
    bound on the size of the symmetric difference, which prunes most false candidates before they are shuffled.
    """
    slices = _slice_sets(sets)
    word_indices = range(PARITY_WORDS)
    mask_template = f"if(pmod(xxhash64(item), {PARITY_WORDS}) = {{}}, shiftleft(1L, hash(item) & 63), 0)"
    parities = sets.groupBy(*_SET_COLUMNS).agg(
        F.array(
            *(F.bit_xor(F.expr(mask_template.format(i))) for i in word_indices)
        ).alias("parity")
    )
    hamming_distance = " + ".join(
        f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in word_indices
    )
    suffix_size = F.sum(F.size("items")).over(
        Window.partitionBy(*_SET_COLUMNS).orderBy(F.desc("slice"))
    )
    item_positions = (
        slices.join(parities, _SET_COLUMNS)
        .select(
            *_SET_COLUMNS,
            "parity",
            suffix_size.alias("later"),
            F.posexplode("items").alias("place", "item"),
        )
        .selectExpr(*_SET_COLUMNS, "parity", "later - place AS rest", "item")
    )
    larger_prefixes = item_positions.filter(
        f"size > {size_threshold} AND 2 * rest >= size"
    )
    smaller_prefixes = item_positions.filter("3 * rest >= 2 * size")
    smaller_prefixes = smaller_prefixes.toDF(
        "group", "other", "other_size", "other_parity", "other_rest", "item"
    )
    candidates = (
        tiled_join(larger_prefixes, smaller_prefixes, ["item", "group"], "other")
        .filter("3 * least(rest, other_rest) >= size + other_size")
        .filter("other_size < size OR other_size = size AND other < profile")
        .filter(f"3 * ({hamming_distance}) <= size + other_size")
    )
    return _verify_candidates(candidates.select(*_PAIR_COLUMNS).distinct(), slices)


def find_similar_pairs_approx(sets: DataFrame) -> DataFrame:
    """Use MinHash LSH to find at least one similar pair for nearly every set that has one.

    Each set is first compared with the first set in each of its buckets, which handles large groups of similar sets
    in linear time. Only sets that remain unmatched are compared with the other members of their buckets.
    """
    slices = _slice_sets(sets)
    seeds = range(HASHES_PER_BAND)
    banded = materialize(
        repartition_for_fan_out(slices, "group", "profile")
        .selectExpr(*_SET_COLUMNS, "items", f"explode(sequence(1, {BANDS})) AS band")
        .withColumns(
            {
                f"h{i}": F.expr(
                    f"array_min(transform(items, x -> xxhash64(x, band, {i})))"
                )
                for i in seeds
            }
        )
        .groupBy(*_SET_COLUMNS, "band")
        .agg(
            F.xxhash64("group", "band", *(F.min(f"h{i}") for i in seeds)).alias(
                "bucket"
            )
        )
        .drop("band")
    )
    buckets = banded.groupBy("bucket").agg(
        F.expr("count(*) AS members"), F.expr("min(struct(profile, size)) AS first")
    )
    collisions = lookup_join(
        banded, buckets.filter("members > 1"), ["bucket"], "inner"
    ).filter("profile <> first.profile")
    collisions = materialize(collisions)
    initial_candidates = (
        collisions.select(*_SET_COLUMNS, "first.profile", "first.size")
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )
    verified_pairs = materialize(_verify_candidates(initial_candidates, slices))
    matched = verified_pairs.selectExpr(
        "group", "explode(array(profile, other)) AS profile"
    ).distinct()
    large_buckets = collisions.filter("members > 2").select("bucket", *_SET_COLUMNS)
    other_sets = large_buckets.toDF("bucket", "group", "other", "other_size")
    fallback_candidates = tiled_join(
        without(large_buckets, matched), other_sets, ["bucket", "group"], "other"
    ).filter("profile <> other")
    return verified_pairs.union(
        _verify_candidates(
            fallback_candidates.select(*_PAIR_COLUMNS).distinct(), slices
        )
    )


def _slice_sets(sets: DataFrame) -> DataFrame:
    by_slice = sets.groupBy(
        *_SET_COLUMNS, F.expr(f"item div {ITEMS_PER_SLICE} AS slice")
    )
    return materialize(
        by_slice.agg(F.sort_array(F.collect_list("item")).alias("items"))
    )


def _verify_candidates(candidates: DataFrame, slices: DataFrame) -> DataFrame:
    other_slices = slices.selectExpr(
        "group", "profile AS other", "slice", "items AS other_items"
    )
    size_filtered = repartition_for_fan_out(
        candidates.filter(f"least(size, other_size) >= {_MIN_OVERLAP_EXPR}"),
        "profile",
        "other",
    )
    return (
        lookup_join(
            lookup_join(size_filtered, slices, _SET_COLUMNS, "inner"),
            other_slices,
            ["group", "other", "slice"],
            "inner",
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.expr("sum(size(array_intersect(items, other_items))) AS shared"))
        .filter(f"shared >= {_MIN_OVERLAP_EXPR}")
    )
