"""Shared filters and aggregations over order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import Period

TOP_N = 5


def filter_lines(
    lines: DataFrame, period: Period | None = None, **filters: str | None
) -> DataFrame:
    """Filter order lines by ``period`` and by column equality, e.g. ``category="Toys"``.

    Filters set to ``None`` are ignored. All predicates are pushed down to the Parquet scan.
    """
    for column, value in filters.items():
        if value is not None:
            lines = lines.filter(F.col(column) == value)
    return lines if period is None else lines.filter(period.holds())


def filter_with_state(lines: DataFrame) -> DataFrame:
    """Keep order lines with a non-empty shipping state. Values are not validated or normalised."""
    return lines.filter("shipping_state <> ''")


def filter_with_customer(lines: DataFrame) -> DataFrame:
    """Keep order lines with a non-empty customer id."""
    return lines.filter("customer_id <> ''")


def aggregate_sales(lines: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute total ``units`` and ``revenue`` per key."""
    return lines.groupBy(*keys).agg(
        F.expr("sum(quantity) AS units"), F.expr("sum(revenue) AS revenue")
    )


def count_distinct_orders(lines: DataFrame, *keys: str) -> DataFrame:
    """Count distinct ``orders`` per key. This shuffles order ids, so rankings call it only for their top-N keys."""
    return lines.groupBy(*keys).agg(F.expr("count(DISTINCT order_id) AS orders"))


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of ``column`` over all rows as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()
