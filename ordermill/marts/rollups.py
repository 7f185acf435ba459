"""Sales rollups at coarser grains than the daily fact, whose distinct counts are non-additive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.sketches import hll_sketch_sql
from ordermill.marts.core import FACT_KEY
from ordermill.schemas import MONEY
from ordermill.sources.table import Layout

DAILY_REACH = Layout(
    "marts/fct_daily_reach",
    {
        "order_date": "date",
        "store_name": "string",
        "category": "string",
        "units": "bigint",
        "revenue": MONEY,
        "order_sketch": "binary",
        "customer_sketch": "binary",
    },
    "order_month",
    derived_from="trunc(order_date, 'month')",
    cluster=("order_date", "store_name"),
)

_EXPLODE_STORE_ROLLUP = "explode(array(store_name, NULL))"


def sales_by_grain(silver: DataFrame) -> DataFrame:
    """Compute exact sales by day, week and month, per store and across all stores (null ``store_name``).

    Grouping sets with two distinct counts would shuffle every order line eighteen times. Instead, each order and
    customer is reduced to its set of active days, bounded by the date range, and counted once per active period.
    """
    active_days = (
        silver.selectExpr(
            "order_date",
            "store_name",
            "stack(2, true, order_id, false, customer_id) AS (is_order, id)",
        )
        .filter("id IS NOT NULL")
        .withColumn("store_name", F.expr(_EXPLODE_STORE_ROLLUP))
        .groupBy("id", "is_order", "store_name")
        .agg(F.collect_set("order_date").alias("days"))
    )
    daily_sales = (
        silver.groupBy("order_date", "store_name")
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
        .withColumn("store_name", F.expr(_EXPLODE_STORE_ROLLUP))
        .withColumn("days", F.array("order_date"))
    )
    periods_sql = """stack(3,
        'day', days,
        'week', array_distinct(transform(days, day -> trunc(day, 'week'))),
        'month', array_distinct(transform(days, day -> trunc(day, 'month')))) AS (grain, starts)"""
    return (
        active_days.unionByName(daily_sales, allowMissingColumns=True)
        .selectExpr("*", periods_sql)
        .withColumn("period_start", F.explode_outer("starts"))
        .groupBy("grain", "period_start", "store_name")
        .agg(
            F.expr("count_if(is_order) AS orders"),
            F.expr("sum(units) AS units"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("count_if(NOT is_order) AS unique_customers"),
        )
    )


def daily_reach(silver: DataFrame) -> DataFrame:
    """Build the daily fact with HyperLogLog sketches in place of distinct counts, so it rolls up to any grain."""
    return silver.groupBy(*FACT_KEY).agg(
        F.expr("sum(quantity) AS units"),
        F.expr("sum(revenue) AS revenue"),
        F.expr(f"{hll_sketch_sql('order_id')} AS order_sketch"),
        F.expr(f"{hll_sketch_sql('customer_id')} AS customer_sketch"),
    )


def monthly_reach(reach: DataFrame) -> DataFrame:
    """Roll up :func:`daily_reach` to monthly sales with estimated order and customer counts, per store and overall."""
    rollup_aggs = [
        F.expr("sum(units) AS units"),
        F.expr("sum(revenue) AS revenue"),
        F.expr("hll_union_agg(order_sketch) AS order_sketch"),
        F.expr("hll_union_agg(customer_sketch) AS customer_sketch"),
    ]
    return (
        reach.groupBy(F.trunc("order_date", "month").alias("month_start"), "store_name")
        .agg(*rollup_aggs)
        .withColumn("store_name", F.expr(_EXPLODE_STORE_ROLLUP))
        .groupBy("month_start", "store_name")
        .agg(*rollup_aggs)
        .selectExpr(
            "month_start",
            "store_name",
            "units",
            "revenue",
            "hll_sketch_estimate(order_sketch) AS orders_estimate",
            "hll_sketch_estimate(customer_sketch) AS customers_estimate",
        )
    )
