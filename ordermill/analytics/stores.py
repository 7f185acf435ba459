"""Store rankings and revenue comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.scope import TOP_N, grand_total
from ordermill.functions.money import subtract, safe_divide
from ordermill.marts import core
from ordermill.operators.ranking import top, top_per_group


def get_top_and_bottom_stores(dim_store: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` and bottom ``n`` stores by revenue from the store dimension."""
    top_stores, bottom_stores = (
        top(
            dim_store, [sort_order("total_revenue"), "store_name"], n, "store_rank"
        ).withColumn("side", F.lit(side))
        for side, sort_order in (("best", F.desc), ("worst", F.asc))
    )
    return top_stores.unionByName(bottom_stores).select(
        "side",
        "store_rank",
        "store_name",
        "total_revenue",
        "total_orders",
        safe_divide("total_revenue", grand_total(dim_store, "total_revenue")).alias(
            "revenue_share"
        ),
    )


def get_daily_top_stores(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` stores by revenue for each order date."""
    sales = lines.groupBy("order_date", "store_name").agg(*core.sales_measures())
    top_stores = top_per_group(
        sales, ["order_date"], [F.desc("revenue"), "store_name"], n, "store_rank"
    )
    return top_stores.select(
        "order_date", "store_rank", "store_name", "revenue", "units", "orders"
    )


def compare_clean_revenue(silver: DataFrame) -> DataFrame:
    """Compare monthly store revenue with and without flagged lines. An order is clean if it has no flagged lines."""
    orders = silver.groupBy(
        F.trunc("order_date", "month").alias("month_start"), "store_name", "order_id"
    ).agg(
        F.expr("count(*) AS line_count"),
        F.expr("sum(revenue) AS revenue"),
        F.expr("count_if(size(dq_flags) = 0) AS clean_lines"),
        F.expr("sum(if(size(dq_flags) = 0, revenue, 0)) AS clean_revenue"),
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("line_count", "revenue", "clean_lines", "clean_revenue")
    )
    return (
        orders.groupBy("month_start", "store_name")
        .agg(*sum_exprs, F.expr("count_if(clean_lines = line_count) AS clean_orders"))
        .withColumn(
            "flagged_share",
            safe_divide(subtract("revenue", "clean_revenue"), "revenue"),
        )
    )
