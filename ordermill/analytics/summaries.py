"""Daily and monthly sales summaries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.scope import filter_lines, aggregate_sales
from ordermill.functions.dates import Period, is_in_dates
from ordermill.functions.money import (
    subtract,
    percent_change,
    format_percent,
    divide_half_up,
    sum_where,
    format_usd,
)
from ordermill.marts import core
from ordermill.operators.joins import lookup_join


def compare_yesterday_to_last_week(daily_revenue: DataFrame, today: date) -> DataFrame:
    """Compare yesterday's sales per category with the same weekday a week earlier, using the daily fact table."""
    yesterday = today - timedelta(1)
    is_yesterday = F.col("order_date") == yesterday
    return (
        daily_revenue.filter(
            is_in_dates("order_date", [yesterday, yesterday - timedelta(7)])
        )
        .groupBy("category")
        .agg(
            sum_where(is_yesterday, "revenue").alias("revenue"),
            sum_where(~is_yesterday, "revenue").alias("revenue_week_ago"),
            sum_where(is_yesterday, "units").alias("units"),
            sum_where(~is_yesterday, "units").alias("units_week_ago"),
        )
        .withColumn("revenue_change", subtract("revenue", "revenue_week_ago"))
        .withColumn("pct_change", percent_change("revenue", "revenue_week_ago"))
    )


def summarise_last_month(lines: DataFrame, today: date) -> DataFrame:
    """Return one row with the sales totals and average order value for the previous calendar month."""
    month = Period.month_before(today)
    totals = filter_lines(lines, month).agg(
        F.lit(month.start).alias("month_start"), *core.sales_measures()
    )
    return totals.withColumn("aov", divide_half_up("revenue", "orders", 2))


def format_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Return revenue per month and category, also formatted as USD and as a percentage of the monthly total."""
    sales = aggregate_sales(
        lines, F.trunc("order_date", "month").alias("month_start"), "category"
    )
    monthly_totals = sales.groupBy("month_start").agg(
        F.sum("revenue").alias("month_revenue")
    )
    return lookup_join(sales, monthly_totals, ["month_start"]).select(
        "month_start",
        "category",
        "revenue",
        format_usd("revenue").alias("revenue_text"),
        format_percent("revenue", "month_revenue").alias("share_text"),
    )
