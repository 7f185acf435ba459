"""Product analytics: top sellers, sales trends and promotion priority."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.scope import TOP_N, count_distinct_orders, grand_total
from ordermill.functions.dates import Period
from ordermill.functions.money import safe_divide, divide_half_up, sum_where
from ordermill.marts import core
from ordermill.operators.joins import semi_join
from ordermill.operators.ranking import with_dense_ranks, with_percent_ranks, top
from ordermill.sources.scratch import materialize

RECENT_DAYS = 28
STALE_AFTER_DAYS = 30


def get_top_products_by_revenue(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` products by revenue, with their primary category and order count."""
    top_products = top(
        core.dim_product(lines),
        [F.desc("total_revenue"), "product_name"],
        n,
        "revenue_rank",
    )
    top_products = materialize(
        top_products.select("revenue_rank", "product_name", "category", "total_revenue")
    )
    order_counts = count_distinct_orders(
        semi_join(lines, top_products.select("product_name")), "product_name"
    )
    return top_products.join(order_counts, "product_name").selectExpr(
        *top_products.columns, "orders AS total_orders"
    )


def compare_order_value_and_units(lines: DataFrame) -> DataFrame:
    """Rank all products by revenue per order and by units; a large ``rank_gap`` indicates high value but low volume."""
    products = (
        lines.groupBy("product_name")
        .agg(*core.sales_measures())
        .select(
            "product_name",
            "orders",
            "units",
            divide_half_up("revenue", "orders", 2).alias("revenue_per_order"),
        )
    )
    ranked = with_dense_ranks(
        products, {"rpo_rank": "revenue_per_order", "units_rank": "units"}
    )
    return ranked.withColumn("rank_gap", F.expr("units_rank - rpo_rank"))


def promotion_priority(
    lines: DataFrame, today: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Score products and categories from 0 to 1 by averaging their percent ranks for recent units and revenue."""
    sales = (
        lines.filter(F.col("order_date") < today)
        .groupBy("product_name", "category")
        .agg(
            sum_where(Period.days_before(today, days).holds(), "quantity").alias(
                "recent_units"
            ),
            F.sum("revenue").alias("revenue"),
        )
    )
    sales_by_level = (
        sales.selectExpr(
            "*",
            "stack(2, 'product', product_name, 'category', category) AS (level, name)",
        )
        .filter("level = 'product' OR name <> ''")
        .groupBy("level", "name")
        .agg(
            F.sum("recent_units").alias("recent_units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    sales_by_level = materialize(sales_by_level)
    ranked = with_percent_ranks(
        sales_by_level, ["level"], {"by_units": "recent_units", "by_revenue": "revenue"}
    )
    return ranked.select(
        "level",
        "name",
        (F.col("recent_units") / days).alias("velocity"),
        safe_divide(
            "revenue",
            grand_total(sales_by_level.filter("level = 'product'"), "revenue"),
        ).alias("revenue_share"),
        F.expr("(by_units + by_revenue) / 2 AS score"),
    )


def find_trending_products(
    lines: DataFrame, today: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Return products that sold more units in the last ``days`` complete days than in the prior equal-length period."""
    recent_period = Period.days_before(today, days)
    prior_period = Period.days_before(recent_period.start, days)
    return (
        lines.filter(F.col("order_date") < today)
        .groupBy("product_name")
        .agg(
            sum_where(recent_period.holds(), "quantity").alias("recent_units"),
            sum_where(prior_period.holds(), "quantity").alias("prior_units"),
            sum_where(recent_period.holds(), "revenue").alias("recent_revenue"),
            sum_where(prior_period.holds(), "revenue").alias("prior_revenue"),
            F.min("order_date").alias("first_sold"),
        )
        .filter("recent_units > prior_units")
        .withColumn(
            "unit_growth", F.expr("try_divide(recent_units - prior_units, prior_units)")
        )
        .withColumn("is_new", F.col("first_sold") >= recent_period.start)
        .drop("first_sold")
    )


def find_stale_products(
    dim_product: DataFrame, today: date, days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return products in ``dim_product`` last sold more than ``days`` days before ``today``."""
    days_since = F.datediff(F.lit(today), "last_sold_date")
    return dim_product.filter(days_since > days).select(
        "product_name",
        "last_sold_date",
        days_since.alias("days_since"),
        "total_units_sold",
        "total_revenue",
    )
