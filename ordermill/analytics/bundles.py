"""Market basket analysis: product pairs, frequent itemsets and association rules."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.scope import filter_with_state
from ordermill.operators import itemsets
from ordermill.operators.joins import lookup_join, semi_join
from ordermill.sources.scratch import materialize

MIN_SUPPORT = Fraction("0.0005")
MIN_ORDERS = 3
MIN_CONFIDENCE = Fraction("0.2")


def find_product_pairs_by_state(lines: DataFrame) -> DataFrame:
    """Return per-state support, confidence and lift for product pairs found in at least two of the state's orders."""
    basket_items = materialize(
        filter_with_state(lines)
        .selectExpr(
            "shipping_state AS group", "order_id AS basket", "product_name AS item"
        )
        .distinct()
    )
    item_counts = materialize(
        basket_items.groupBy("group", "item").count().filter("count > 1")
    )
    pairs = itemsets.find_repeated_pairs(
        semi_join(basket_items, item_counts.select("group", "item"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_counts.toDF("group", f"item_{side}", f"with_{side}"),
            ["group", f"item_{side}"],
        )
    basket_counts = basket_items.groupBy("group").agg(
        F.count_distinct("basket").alias("all_baskets")
    )
    return lookup_join(pairs, basket_counts, ["group"]).selectExpr(
        "group AS shipping_state",
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets AS orders",
        "baskets / all_baskets AS support",
        "baskets / with_a AS confidence_a",
        "baskets / with_b AS confidence_b",
        "(baskets / with_a) / (with_b / all_baskets) AS lift",
    )


def find_frequent_itemsets(
    lines: DataFrame, min_support: Fraction = MIN_SUPPORT, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return all itemsets of two or more products that meet the support and order thresholds, with no size limit."""
    frequent_itemsets = itemsets.frequent_sets(
        lines.select("order_id", "product_name"), min_support, min_orders
    )
    return frequent_itemsets.filter("size(items) > 1").selectExpr(
        "items AS products", "size(items) AS set_size", "baskets AS orders", "support"
    )


def build_association_rules(
    lines: DataFrame,
    min_confidence: Fraction = MIN_CONFIDENCE,
    min_support: Fraction = MIN_SUPPORT,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Derive association rules (base products -> add-on) that meet ``min_confidence`` from frequent itemsets."""
    frequent_itemsets = itemsets.frequent_sets(
        lines.select("order_id", "product_name"), min_support, min_orders
    )
    rules = itemsets.association_rules(frequent_itemsets, min_confidence)
    return rules.toDF(
        "base_products", "add_on", "orders", "base_orders", "confidence", "lift"
    )
