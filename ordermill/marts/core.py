"""The star schema: the daily revenue fact, the product and store dimensions, and the order-line view."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import Period
from ordermill.schemas import PERSONAL_COLUMNS, SOURCE_COLUMNS

FACT_KEY = ("order_date", "store_name", "category")
ORDER_VIEW_COLUMNS = tuple(
    name for name in SOURCE_COLUMNS if name not in PERSONAL_COLUMNS
)


@dataclass(frozen=True)
class Marts:
    """The datasets available to business queries. None of them contains personal data.

    ``order_lines`` returns the order-line view for a period of order dates, or the full view when given ``None``.
    """

    daily_revenue: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    order_lines: Callable[[Period | None], DataFrame]
    unit_costs: DataFrame | None = None


def sales_measures() -> list[Column]:
    """Return aggregate expressions for orders, units, revenue and customers. Only units and revenue are additive."""
    return [
        F.expr("count(DISTINCT order_id) AS orders"),
        F.expr("coalesce(sum(quantity), 0) AS units"),
        F.expr("coalesce(sum(revenue), 0) AS revenue"),
        F.expr("count(DISTINCT customer_id) AS unique_customers"),
    ]


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Aggregate sales by order date, store and category."""
    return silver.groupBy(*FACT_KEY).agg(*sales_measures())


def product_totals(silver: DataFrame, *finer: str) -> DataFrame:
    """Compute partial aggregates for the product dimension by product, category and any ``finer`` columns."""
    return silver.groupBy(*finer, "product_name", "category").agg(
        F.expr("sum(quantity) AS total_units_sold"),
        F.expr("sum(revenue) AS total_revenue"),
        F.expr("min(order_date) AS first_sold_date"),
        F.expr("max(order_date) AS last_sold_date"),
    )


def combine_product_totals(totals: DataFrame) -> DataFrame:
    """Roll up totals to one row per product, assigning the non-null category with the highest revenue."""
    lifetime_aggs = [
        F.expr("sum(total_units_sold) AS total_units_sold"),
        F.expr("sum(total_revenue) AS total_revenue"),
        F.expr("min(first_sold_date) AS first_sold_date"),
        F.expr("max(last_sold_date) AS last_sold_date"),
    ]
    main_category = F.expr(
        "max(if(category IS NULL, NULL, struct(total_revenue, category))).category AS category"
    )
    category_totals = totals.groupBy("product_name", "category").agg(*lifetime_aggs)
    return category_totals.groupBy("product_name").agg(main_category, *lifetime_aggs)


def dim_product(silver: DataFrame) -> DataFrame:
    """Return lifetime units, revenue, and first and last sale dates per product."""
    return combine_product_totals(product_totals(silver))


def dim_store(silver: DataFrame, *finer: str) -> DataFrame:
    """Return lifetime orders, revenue, and first and last order dates, grouped by store and any ``finer`` columns."""
    return silver.groupBy(*finer, "store_name").agg(
        F.expr("count(DISTINCT order_id) AS total_orders"),
        F.expr("sum(revenue) AS total_revenue"),
        F.expr("min(order_date) AS first_order_date"),
        F.expr("max(order_date) AS last_order_date"),
    )


def order_lines(silver: DataFrame) -> DataFrame:
    """Return all order lines without personal data, flags or audit columns."""
    return silver.selectExpr(*ORDER_VIEW_COLUMNS)


def derive_marts(silver: DataFrame, unit_costs: DataFrame | None = None) -> Marts:
    """Return all four marts, lazily evaluated from silver."""

    def get_order_lines(period: Period | None) -> DataFrame:
        return order_lines(silver.filter(period.holds()) if period else silver)

    return Marts(
        daily_revenue(silver),
        dim_product(silver),
        dim_store(silver),
        get_order_lines,
        unit_costs,
    )
