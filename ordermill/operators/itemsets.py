"""Frequent itemsets, association rules and item co-occurrence, with no limit on basket size."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join, semi_join, without
from ordermill.operators.partitioning import repartition_for_fan_out
from ordermill.operators.ranking import first_per_group
from ordermill.sources.scratch import materialize_iteration, materialize, release

TILE_ITEMS = 256


def frequent_sets(
    transactions: DataFrame, min_support: Fraction, min_baskets: int
) -> DataFrame:
    """Find all itemsets, including singletons, that meet both ``min_support`` and ``min_baskets``.

    Itemsets grow by one item per iteration. For each frequent itemset in a basket, only the items that extend it to
    another frequent itemset are retained, so a very large basket is never expanded into all its subsets. The support
    threshold bounds these lists: at most (mean basket size / ``min_support``) items can be frequent.

    Args:
        transactions: two columns, basket and item; duplicate rows are ignored.

    Returns:
        ``items`` in ascending order, the number of ``baskets`` containing them, and their share as ``support``.
    """
    basket_items = materialize(transactions.toDF("basket", "item").distinct())
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    candidates = basket_items.withColumn("stem", F.expr("slice(array(item), 1, 0)"))
    levels = []
    while True:
        counts = candidates.groupBy("stem", "item").agg(F.count("*").alias("baskets"))
        frequent = materialize(counts.filter(F.col("baskets") >= min_count))
        levels.append(frequent)
        if frequent.groupBy("stem").count().filter("count > 1").isEmpty():
            break
        extensions = (
            semi_join(candidates, frequent.select("stem", "item"))
            .groupBy("basket", "stem")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .filter("size(items) > 1")
        )
        basket_items = materialize_iteration(basket_items, extensions)
        candidates = _explode_pairs(basket_items).selectExpr(
            "basket", "array_append(stem, item_a) AS stem", "item_b AS item"
        )
    release(basket_items)
    return reduce(DataFrame.unionByName, levels).select(
        F.expr("array_append(stem, item) AS items"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )


def association_rules(itemsets: DataFrame, min_confidence: Fraction) -> DataFrame:
    """Derive ``base`` -> ``add_on`` rules that meet ``min_confidence`` from the output of :func:`frequent_sets`."""
    antecedents = itemsets.selectExpr("items AS base", "baskets AS base_baskets")
    consequents = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS add_on", "support AS add_on_support"
    )
    candidates = (
        itemsets.filter("size(items) > 1")
        .withColumn("add_on", F.explode("items"))
        .selectExpr("array_remove(items, add_on) AS base", "add_on", "baskets")
    )
    return (
        lookup_join(
            lookup_join(candidates, antecedents, ["base"]), consequents, ["add_on"]
        )
        .filter(
            f"baskets * {min_confidence.denominator} >= base_baskets * {min_confidence.numerator}"
        )
        .withColumn("confidence", F.expr("baskets / base_baskets"))
        .withColumn("lift", F.expr("confidence / add_on_support"))
        .drop("add_on_support")
    )


def find_repeated_pairs(basket_items: DataFrame) -> DataFrame:
    """Find item pairs that co-occur in at least two baskets of a group.

    Baskets with more than ``TILE_ITEMS`` items are split into tiles, and tile pairs are distributed across the cluster.
    The largest such basket in each group is never expanded: a repeated pair must also occur in another basket, so it
    is enough to look up the other baskets' pairs in it.

    Args:
        basket_items: distinct rows of ``group``, ``basket`` and ``item``. Scanned multiple times.

    Returns:
        ``group``, ``item_a``, ``item_b`` (the greater) and the number of ``baskets``.
    """
    keys = ["group", "basket"]
    oversized = materialize(
        basket_items.groupBy(*keys)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > TILE_ITEMS)
    )
    if oversized.isEmpty():
        return _count_pairs(_explode_pairs(_collect_items(basket_items, keys))).filter(
            "baskets > 1"
        )

    largest = first_per_group(oversized, ["group"], [F.desc("size"), "basket"]).select(
        *keys
    )
    tile_id = F.expr(f"pmod(xxhash64(item), coalesce(size, 0) div {TILE_ITEMS} + 1)")
    remaining_items = lookup_join(without(basket_items, largest), oversized, keys)
    tiles = materialize(
        _collect_items(remaining_items.withColumn("tile", tile_id), [*keys, "tile"])
    )
    right_tiles = tiles.filter("tile > 0").selectExpr(
        *keys, "tile AS later_tile", "items AS later_items"
    )
    cross_tile_pairs = (
        repartition_for_fan_out(
            tiles.join(right_tiles, keys).filter("tile < later_tile"),
            *keys,
            "tile",
            "later_tile",
        )
        .withColumn("one", F.explode("items"))
        .withColumn("other", F.explode("later_items"))
        .selectExpr(
            "group", "least(one, other) AS item_a", "greatest(one, other) AS item_b"
        )
    )
    pairs = _count_pairs(
        _explode_pairs(tiles)
        .select(*cross_tile_pairs.columns)
        .unionByName(cross_tile_pairs)
    )
    for side in "ab":
        items_in_largest = semi_join(basket_items, largest).selectExpr(
            "group", f"item AS item_{side}", f"1 AS has_{side}"
        )
        pairs = lookup_join(pairs, items_in_largest, ["group", f"item_{side}"])
    pair_counts = pairs.selectExpr(
        *cross_tile_pairs.columns, "baskets + coalesce(has_a * has_b, 0) AS baskets"
    )
    return pair_counts.filter("baskets > 1")


def _collect_items(basket_items: DataFrame, keys: list[str]) -> DataFrame:
    return basket_items.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _explode_pairs(item_lists: DataFrame) -> DataFrame:
    return item_lists.selectExpr(
        "*", "posexplode(items) AS (place, item_a)"
    ).selectExpr("*", "explode(slice(items, place + 2, size(items))) AS item_b")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("group", "item_a", "item_b").agg(F.count("*").alias("baskets"))
