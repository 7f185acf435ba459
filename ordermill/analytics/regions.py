"""Regional analytics: top products, outliers and sales trends by shipping state."""

from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.analytics.scope import (
    TOP_N,
    filter_lines,
    aggregate_sales,
    grand_total,
    filter_with_state,
)
from ordermill.functions.dates import Period
from ordermill.functions.money import percent_change, safe_divide, sum_where
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import with_row_numbers, top_per_group
from ordermill.sources.scratch import materialize

LARGE_SAMPLE_LINES = 30


def get_top_products_by_state(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each state's top ``n`` products by revenue. A ``regional_index`` above 1 means it over-indexes there."""
    sales = materialize(
        aggregate_sales(filter_with_state(lines), "shipping_state", "product_name")
    )
    top_products = top_per_group(
        sales,
        ["shipping_state"],
        [F.desc("revenue"), "product_name"],
        n,
        "revenue_rank",
    )
    for key, total_col in (
        ("shipping_state", "state_revenue"),
        ("product_name", "product_revenue"),
    ):
        top_products = lookup_join(
            top_products,
            sales.groupBy(key).agg(F.sum("revenue").alias(total_col)),
            [key],
        )
    state_share = safe_divide("revenue", "state_revenue")
    return top_products.select(
        "shipping_state",
        "revenue_rank",
        "product_name",
        "revenue",
        "units",
        state_share.alias("state_share"),
        safe_divide(
            state_share, safe_divide("product_revenue", grand_total(sales, "revenue"))
        ).alias("regional_index"),
    )


def find_regional_outliers(
    lines: DataFrame, min_lines: int = 5, t_threshold: float = 1.96
) -> DataFrame:
    """Find states where a product's revenue per line differs from all other states combined, using Welch's t-test.

    Leave-one-out moments are summed over the preceding and following rows, centred on the mean of the largest other
    state. Subtracting a state's own moments from the total would cause catastrophic cancellation when it dominates.
    """
    size_desc_window = Window.partitionBy("product_name").orderBy(
        F.desc("n"), "shipping_state"
    )
    preceding_window = size_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy("n", F.desc("shipping_state"))

    def sum_other_states(value: Column | str) -> Column:
        preceding_sum = F.sum(value).over(preceding_window)
        following_sum = F.sum(value).over(following_window)
        return F.coalesce(preceding_sum + following_sum, preceding_sum, following_sum)

    def compute_rest_sum_of_squares(centre_col: str) -> Column:
        offset = F.col("mean_revenue") - F.col(centre_col)
        return sum_other_states(
            F.col("squares") + F.col("n") * offset**2
        ) - safe_divide(sum_other_states(F.col("n") * offset) ** 2, "rest_n")

    state_stats = (
        filter_with_state(lines)
        .groupBy("product_name", "shipping_state")
        .agg(
            F.expr("count(*) AS n"),
            # Rounding error makes tiny and zero variance indistinguishable, so detect constant revenue with min = max.
            F.expr(
                "if(min(revenue) = max(revenue), min(revenue), double(sum(revenue)) / count(*)) AS mean_revenue"
            ),
            F.expr(
                "if(min(revenue) = max(revenue), 0, var_pop(revenue) * count(*)) AS squares"
            ),
        )
        .withColumns(
            {
                "is_largest": F.row_number().over(size_desc_window) == 1,
                "largest_mean": F.first("mean_revenue").over(size_desc_window),
                "second_mean": F.nth_value("mean_revenue", 2).over(size_desc_window),
                "rest_n": sum_other_states("n"),
                "rest_mean": safe_divide(
                    sum_other_states(F.expr("n * mean_revenue")), sum_other_states("n")
                ),
            }
        )
    )
    rest_sum_of_squares = F.when(
        F.col("is_largest"), compute_rest_sum_of_squares("second_mean")
    ).otherwise(compute_rest_sum_of_squares("largest_mean"))
    std_error_expr = "sqrt(squares / (n - 1) / n + greatest(rest_squares, 0) / (rest_n - 1) / rest_n)"
    t_stat_expr = f"if(n >= {max(min_lines, 2)} AND rest_n >= {max(min_lines, 2)}, try_divide(gap, {std_error_expr}), NULL)"
    return (
        state_stats.withColumns(
            {
                "rest_squares": rest_sum_of_squares,
                "gap": F.expr("mean_revenue - rest_mean"),
            }
        )
        .withColumn("t_stat", F.expr(t_stat_expr))
        .filter(F.abs("t_stat") > t_threshold)
        .selectExpr(
            "product_name",
            "shipping_state",
            "n",
            "rest_n",
            "mean_revenue",
            "rest_mean",
            "t_stat",
            "if(t_stat > 0, 'over', 'under') AS direction",
            f"least(n, rest_n) >= {LARGE_SAMPLE_LINES} AS large_sample",
        )
    )


def _truncate_date(day: date, grain: str) -> date:
    return day - timedelta(day.weekday()) if grain == "week" else day.replace(day=1)


def compute_sales_velocity(
    lines: DataFrame, since: date, today: date, grain: Literal["week", "month"] = "week"
) -> DataFrame:
    """Compute period-over-period sales per product and state for complete weeks or months from ``since`` onwards.

    Each aggregate is also emitted for the next period, so a period where sales drop to zero still gets a row without
    building a date spine for every product and state.
    """
    start_col = f"{grain}_start"
    first_day = _truncate_date(since, grain)
    last_day = _truncate_date(today, grain) - timedelta(1)
    next_period_expr = (
        f"date_add({start_col}, 7)"
        if grain == "week"
        else f"add_months({start_col}, 1)"
    )
    lines_in_range = filter_lines(
        filter_with_state(lines),
        Period(_truncate_date(first_day - timedelta(1), grain), last_day),
    )
    is_current = F.col("own")
    return (
        aggregate_sales(
            lines_in_range,
            "product_name",
            "shipping_state",
            F.trunc("order_date", grain).alias(start_col),
        )
        .selectExpr(
            "*",
            f"stack(2, true, {start_col}, false, {next_period_expr}) AS (own, reported)",
        )
        .filter(Period(first_day, last_day).holds("reported"))
        .groupBy("product_name", "shipping_state", F.col("reported").alias(start_col))
        .agg(
            sum_where(is_current, "units").alias("units"),
            sum_where(~is_current, "units").alias("prev_units"),
            sum_where(is_current, "revenue").alias("revenue"),
            sum_where(~is_current, "revenue").alias("prev_revenue"),
        )
        .withColumn("pct_change", percent_change("revenue", "prev_revenue"))
        .withColumn(
            "trend",
            F.expr(
                "if(revenue = prev_revenue, 'flat', if(revenue > prev_revenue, 'up', 'down'))"
            ),
        )
    )


def get_monthly_product_revenue_by_state(
    lines: DataFrame, product_name: str, period: Period
) -> DataFrame:
    """Return a product's revenue per state for each month in ``period``, with month-over-month change and rank."""
    product_lines = filter_lines(
        filter_with_state(lines), period, product_name=product_name
    )
    state_sales = (
        aggregate_sales(
            product_lines,
            "shipping_state",
            F.trunc("order_date", "month").alias("month_start"),
        )
        .groupBy("shipping_state")
        .agg(
            F.expr("sum(revenue) AS state_revenue"),
            F.expr(
                "map_from_entries(collect_list(struct(month_start, revenue))) AS by_month"
            ),
        )
    )
    first_month_expr = f"DATE'{period.start.replace(day=1)}'"
    max_month_offset = (
        (period.end.year - period.start.year) * 12
        + period.end.month
        - period.start.month
    )
    return (
        with_row_numbers(
            state_sales,
            [],
            [F.desc("state_revenue"), "shipping_state"],
            "state_rank",
            "states",
        )
        .withColumn("offset", F.expr(f"explode(sequence(0, {max_month_offset}))"))
        .withColumn("month_start", F.expr(f"add_months({first_month_expr}, offset)"))
        .withColumn("revenue", F.expr("coalesce(by_month[month_start], 0)"))
        .withColumn(
            "prev_revenue",
            F.expr(
                "if(offset > 0, coalesce(by_month[add_months(month_start, -1)], 0), NULL)"
            ),
        )
        .withColumn("pct_change", percent_change("revenue", "prev_revenue"))
        .selectExpr(
            "shipping_state",
            "month_start",
            "revenue",
            "prev_revenue",
            "pct_change",
            "state_revenue",
            "int(state_rank) AS state_rank",
        )
    )
