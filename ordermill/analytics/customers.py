"""Customer analytics: top buyers, purchase similarity and promotion audiences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.scope import (
    TOP_N,
    aggregate_sales,
    filter_with_customer,
    filter_with_state,
)
from ordermill.marts import core
from ordermill.operators import set_similarity
from ordermill.operators.joins import semi_join
from ordermill.operators.ranking import first_per_group, top
from ordermill.sources.scratch import materialize


def find_bulk_buyers(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` customers by units and by spend, with their largest order and most-ordered product."""
    customer_sales = aggregate_sales(filter_with_customer(lines), "customer_id")
    top_by_units, top_by_spend = (
        top(
            customer_sales, [F.desc(measure), "customer_id"], n, "customer_rank"
        ).withColumn("ranked_by", F.lit(label))
        for label, measure in (("units", "units"), ("spend", "revenue"))
    )
    top_customers = materialize(top_by_units.unionByName(top_by_spend))
    top_customer_lines = semi_join(lines, top_customers.select("customer_id"))
    order_stats = (
        aggregate_sales(top_customer_lines, "customer_id", "order_id")
        .groupBy("customer_id")
        .agg(F.count("*").alias("orders"), F.max("units").alias("largest_order_units"))
    )
    product_sales = top_customer_lines.groupBy("customer_id", "product_name").agg(
        *core.sales_measures()
    )
    favourite_products = first_per_group(
        product_sales,
        ["customer_id"],
        [F.desc("orders"), F.desc("units"), "product_name"],
    )
    return (
        top_customers.join(order_stats, "customer_id")
        .join(favourite_products.select("customer_id", "product_name"), "customer_id")
        .selectExpr(
            "ranked_by",
            "customer_rank",
            "customer_id",
            "units AS total_units",
            "revenue AS total_spend",
            "orders",
            "largest_order_units",
            "product_name AS favourite_product",
        )
    )


def _build_product_profiles(lines: DataFrame) -> set_similarity.Profiles:
    purchases = filter_with_customer(filter_with_state(lines)).select(
        "shipping_state", "customer_id", "product_name"
    )
    return set_similarity.build_profiles(purchases)


def find_most_similar_customers(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each customer's ``n`` nearest neighbours within each state by product set similarity.

    A match requires at least two shared products and a Jaccard similarity of at least 0.5.
    """
    matches = set_similarity.find_nearest_neighbours(_build_product_profiles(lines), n)
    return matches.toDF(
        "shipping_state", "customer_id", "match_rank", "match_id", "shared", "jaccard"
    )


def find_lookalikes(lines: DataFrame) -> DataFrame:
    """Return one similar customer in the same state for each customer with a match."""
    matches = set_similarity.find_similar_members_approx(_build_product_profiles(lines))
    return matches.toDF(
        "shipping_state", "customer_id", "match_id", "shared", "jaccard"
    )


def build_audiences(lines: DataFrame) -> DataFrame:
    """Build promotion audiences per state as connected components of customers with similar product sets."""
    communities = set_similarity.find_communities(_build_product_profiles(lines))
    return communities.toDF(
        "shipping_state", "customer_id", "community_id", "community_size"
    )
