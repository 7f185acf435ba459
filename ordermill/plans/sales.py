"""Plans for sales analytics by product, category, state and store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import (
    bundles,
    categories,
    products,
    regions,
    spelling,
    stores,
    summaries,
)
from ordermill.analytics.scope import TOP_N, filter_lines
from ordermill.functions.dates import Period
from ordermill.plans.snapshot import (
    FEED_START,
    FIRST_FULL_WEEK,
    REPORTING_DAY,
    REPORTING_PERIOD,
    Snapshot,
)


def _read_order_lines(
    spark: SparkSession,
    folder: str,
    period: Period | None = None,
    **exactly: str | None
) -> DataFrame:
    return filter_lines(Snapshot(spark, folder).order_lines(period), **exactly)


def top_products_by_revenue(
    spark: SparkSession,
    folder: str,
    period: Period = REPORTING_PERIOD,
    n: int = TOP_N,
    category: str | None = None,
) -> DataFrame:
    """Return the products with the highest revenue in a period, overall or in one category."""
    return products.get_top_products_by_revenue(
        _read_order_lines(spark, folder, period, category=category), n
    )


def revenue_per_order_vs_units(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare products by revenue per order and by units sold."""
    return products.compare_order_value_and_units(
        _read_order_lines(spark, folder, period)
    )


def promotion_priority(
    spark: SparkSession, folder: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Score products and categories for promotion based on recent sales velocity and revenue."""
    return products.promotion_priority(_read_order_lines(spark, folder), today)


def trending_products(
    spark: SparkSession, folder: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the products that sold more in the last four weeks than in the previous four."""
    return products.find_trending_products(_read_order_lines(spark, folder), today)


def stale_products(
    spark: SparkSession, folder: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the products that have not sold for more than thirty days."""
    return products.find_stale_products(
        Snapshot(spark, folder).marts.dim_product, today
    )


def top_products_per_category(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD, n: int = TOP_N
) -> DataFrame:
    """Return each category's best-selling products and their share of its sales."""
    return categories.get_top_products_by_category(
        _read_order_lines(spark, folder, period), n
    )


def category_aov_units(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Rank categories by average order value and by units sold."""
    return categories.rank_by_order_value_and_units(
        _read_order_lines(spark, folder, period)
    )


def price_tier_volume(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare each category's low, mid and premium price tiers by volume and revenue."""
    return categories.compare_price_tiers(_read_order_lines(spark, folder, period))


def category_margin(
    spark: SparkSession,
    folder: str,
    period: Period = REPORTING_PERIOD,
    costs: str | None = None,
) -> DataFrame:
    """Rank categories by gross margin, or by list price realisation when no costs are available.

    ``costs`` is the path to a Parquet table of ``product_name`` and ``unit_cost``. Defaults to the snapshot's costs.
    """
    unit_costs = (
        spark.read.parquet(costs) if costs else Snapshot(spark, folder).unit_costs
    )
    return categories.rank_by_margin(
        _read_order_lines(spark, folder, period), unit_costs
    )


def top_products_by_state(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD, n: int = TOP_N
) -> DataFrame:
    """Return each shipping state's best-selling products and the regional concentration of their demand."""
    return regions.get_top_products_by_state(
        _read_order_lines(spark, folder, period), n
    )


def state_product_outliers(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Find the states where a product's revenue per order line differs significantly from other states."""
    return regions.find_regional_outliers(_read_order_lines(spark, folder, period))


def sales_velocity(
    spark: SparkSession,
    folder: str,
    since: date = FIRST_FULL_WEEK,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Compute the week-over-week change in sales by product and state."""
    return regions.compute_sales_velocity(
        _read_order_lines(spark, folder), since, today, "week"
    )


def sales_velocity_monthly(
    spark: SparkSession,
    folder: str,
    since: date = FEED_START,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Compute the month-over-month change in sales by product and state."""
    return regions.compute_sales_velocity(
        _read_order_lines(spark, folder), since, today, "month"
    )


def product_state_mom(
    spark: SparkSession,
    folder: str,
    product_name: str = "Tovani Compact Headphones",
    since: date = FEED_START,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Rank states by revenue for one product, with the month-over-month change for each complete month."""
    complete_months = Period(since, Period.month_before(today).end)
    return regions.get_monthly_product_revenue_by_state(
        _read_order_lines(spark, folder), product_name, complete_months
    )


def store_ranking(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Return the top and bottom stores by lifetime revenue."""
    return stores.get_top_and_bottom_stores(Snapshot(spark, folder).marts.dim_store, n)


def top_stores_by_day(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Return the top-selling stores for each day."""
    return stores.get_daily_top_stores(_read_order_lines(spark, folder), n)


def revenue_without_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly store revenue with and without flagged order lines."""
    return stores.compare_clean_revenue(Snapshot(spark, folder).silver)


def store_day_orders(
    spark: SparkSession,
    folder: str,
    store_name: str = "Quillbay Online",
    day: date = date(2025, 11, 27),
) -> DataFrame:
    """Return all order lines for one store on one day, excluding PII."""
    return _read_order_lines(spark, folder, Period(day, day), store_name=store_name)


def day_vs_last_week(
    spark: SparkSession, folder: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Compare yesterday's sales with the same weekday a week earlier, by category."""
    return summaries.compare_yesterday_to_last_week(
        Snapshot(spark, folder).marts.daily_revenue, today
    )


def last_month_summary(
    spark: SparkSession, folder: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return sales totals for the previous calendar month."""
    return summaries.summarise_last_month(
        _read_order_lines(spark, folder, Period.month_before(today)), today
    )


def formatted_summary(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return monthly revenue by category, with dollar amounts and percentages formatted for reporting."""
    return summaries.format_monthly_revenue(_read_order_lines(spark, folder, period))


def product_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the pairs of products that are ordered together in each state."""
    return bundles.find_product_pairs_by_state(_read_order_lines(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all frequent itemsets, of any size, of products ordered together."""
    return bundles.find_frequent_itemsets(_read_order_lines(spark, folder))


def bundle_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Build association rules that recommend a product for a given set of products."""
    return bundles.build_association_rules(_read_order_lines(spark, folder))


def anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, inconsistently spelled and rare product names and shipping states in the raw table."""
    return spelling.find_value_anomalies(Snapshot(spark, folder).raw)


def name_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of near-duplicate product names where one is probably a typo."""
    return spelling.find_likely_typos(_read_order_lines(spark, folder))


def state_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely misspelled shipping states, with the state inferred from their zip codes."""
    return spelling.find_misspelled_states(Snapshot(spark, folder).silver)


def product_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each product name to its canonical spelling, with the revenue split across its variants."""
    return spelling.build_canonical_name_map(_read_order_lines(spark, folder))
