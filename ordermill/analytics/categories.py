"""Category rankings and comparisons. Null and empty-string categories are treated as distinct."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.analytics.scope import TOP_N, count_distinct_orders, aggregate_sales
from ordermill.functions.money import subtract, multiply, safe_divide, divide_half_up
from ordermill.marts import core
from ordermill.operators.joins import lookup_join, semi_join
from ordermill.operators.ranking import (
    with_dense_ranks,
    with_row_numbers,
    top_per_group,
)
from ordermill.sources.scratch import materialize


def get_top_products_by_category(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` products by revenue in each category, with their share of category revenue."""
    keys = ["category", "product_name"]
    sales = aggregate_sales(lines, *keys).drop("units")
    category_totals = sales.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    top_products = top_per_group(
        sales, ["category"], [F.desc("revenue"), "product_name"], n, "revenue_rank"
    )
    top_products = materialize(lookup_join(top_products, category_totals, ["category"]))
    return lookup_join(
        top_products,
        count_distinct_orders(semi_join(lines, top_products.select(*keys)), *keys),
        keys,
    ).select(
        "category",
        "revenue_rank",
        "product_name",
        "revenue",
        "orders",
        "category_revenue",
        safe_divide("revenue", "category_revenue").alias("category_share"),
    )


def rank_by_order_value_and_units(lines: DataFrame) -> DataFrame:
    """Rank categories by average order value and by units. An order counts once in each of its categories."""
    categories = (
        lines.groupBy("category")
        .agg(*core.sales_measures())
        .select(
            "category",
            "orders",
            "units",
            "revenue",
            divide_half_up("revenue", "orders", 2).alias("aov"),
        )
    )
    return with_dense_ranks(categories, {"aov_rank": "aov", "units_rank": "units"})


def compare_price_tiers(lines: DataFrame, num_tiers: int = 3) -> DataFrame:
    """Bucket each category's products into equal-sized tiers by average price (1 is cheapest) and compare sales."""
    products = aggregate_sales(lines, "category", "product_name").withColumn(
        "price", divide_half_up("revenue", "units", 2)
    )
    ranked = with_row_numbers(
        products, ["category"], ["price", "product_name"], "position", "n"
    )
    # As with NTILE, the first n % num_tiers tiers each get one extra product.
    tier_expr = f"""int(1 + if(position <= (n div {num_tiers} + 1) * (n % {num_tiers}),
        (position - 1) div (n div {num_tiers} + 1),
        (position - 1 - n % {num_tiers}) div greatest(n div {num_tiers}, 1))) AS tier"""
    category_window = Window.partitionBy("category")
    return (
        ranked.groupBy("category", F.expr(tier_expr))
        .agg(
            F.count("*").alias("products"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "revenue_per_unit": safe_divide("revenue", "units"),
                "unit_share": safe_divide(
                    "units", F.sum("units").over(category_window)
                ),
                "revenue_share": safe_divide(
                    "revenue", F.sum("revenue").over(category_window)
                ),
            }
        )
    )


def rank_by_margin(lines: DataFrame, unit_costs: DataFrame | None = None) -> DataFrame:
    """Rank categories by margin rate (1 is highest); ``basis`` indicates what the margin is measured against.

    With ``unit_costs`` (``product_name``, ``unit_cost``), compute gross margin on products with a known cost, using
    the maximum if a product has several. The order feed has no cost data and none is imputed. Without ``unit_costs``,
    the basis is list price, so the margin is the premium over list price or, when negative, the discount given.
    That is not profit. A category whose basis amount overflows has a null margin and ranks last.
    """
    if unit_costs is None:
        basis = "list_price"
        lines_with_basis = lines.withColumn("unit_basis", F.col("unit_price"))
    else:
        costs = (
            unit_costs.groupBy("product_name")
            .agg(F.max("unit_cost").alias("unit_basis"))
            .dropna()
        )
        basis = "unit_cost"
        lines_with_basis = lookup_join(lines, costs, ["product_name"], "inner")
    categories = (
        lines_with_basis.withColumn("line_basis", multiply("unit_basis", "quantity"))
        .groupBy("category", F.lit(basis).alias("basis"))
        .agg(
            F.expr("sum(quantity) AS units"),
            F.expr("sum(revenue) AS revenue"),
            F.expr(
                "if(count(line_basis) = count(*), try_sum(line_basis), NULL) AS basis_amount"
            ),
        )
        .withColumn("margin", subtract("revenue", "basis_amount"))
        .withColumn("margin_rate", safe_divide("margin", "revenue"))
    )
    return with_dense_ranks(categories, {"margin_rank": "margin_rate"})
