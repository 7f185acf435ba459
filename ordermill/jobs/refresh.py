"""Refresh the stored marts from the silver table."""

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from ordermill.marts import core, incremental
from ordermill.session import run_concurrently
from ordermill.sources import paths
from ordermill.sources.warehouse import Warehouse

ORDER_VIEW = "fct_orders"


def rebuild_marts(warehouse: Warehouse) -> None:
    """Fully refresh the daily fact table and both dimensions from silver, and publish the order view."""
    silver_df = warehouse.silver.read()
    incremental.forget(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.daily_revenue.overwrite(core.daily_revenue(silver_df)),
        lambda: warehouse.dim_product.overwrite(core.dim_product(silver_df)),
        lambda: warehouse.dim_store.overwrite(core.dim_store(silver_df)),
        lambda: publish_order_view(warehouse),
    )


def update_marts(warehouse: Warehouse, load_dates: Collection[date]) -> None:
    """Incrementally update the marts for the given load dates. The first call after a rebuild reads all of silver."""
    silver_df = warehouse.silver.read()
    changed_dates = load_dates if incremental.is_built(warehouse) else None
    updates = (
        incremental.update_daily_revenue,
        incremental.update_dim_product,
        incremental.update_dim_store,
    )
    run_concurrently(
        warehouse.spark,
        *(partial(update, warehouse, silver_df, changed_dates) for update in updates),
        lambda: publish_order_view(warehouse),
    )


def publish_order_view(warehouse: Warehouse, name: str = ORDER_VIEW) -> None:
    """Register a view of order lines that excludes personal data and reflects changes to silver immediately."""
    warehouse.silver.publish_view(name, core.ORDER_VIEW_COLUMNS)


def order_view(warehouse: Warehouse, name: str = ORDER_VIEW) -> DataFrame:
    """Read the current contents of the published order view."""
    with paths.batched_listing(warehouse.spark):
        return warehouse.spark.table(name)


def read_marts(warehouse: Warehouse) -> core.Marts:
    """Read the stored marts for use in analytical queries."""
    tables = (warehouse.daily_revenue, warehouse.dim_product, warehouse.dim_store)
    return core.Marts(
        *(table.read() for table in tables),
        lambda period: core.order_lines(warehouse.lines_ordered_in(period)),
        warehouse.unit_costs(),
    )


def compute_mart_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, units, revenue and date range of each stored mart.

    After a refresh, units, revenue and date range reconcile across the marts that report them.
    """
    daily_revenue_df, products_df, stores_df, order_lines_df = run_concurrently(
        warehouse.spark,
        warehouse.daily_revenue.read,
        warehouse.dim_product.read,
        warehouse.dim_store.read,
        partial(order_view, warehouse),
    )
    totals = (
        _aggregate_totals(
            "fct_daily_revenue",
            daily_revenue_df,
            "units",
            "revenue",
            "order_date",
            "order_date",
        ),
        _aggregate_totals(
            "dim_product",
            products_df,
            "total_units_sold",
            "total_revenue",
            "first_sold_date",
            "last_sold_date",
        ),
        _aggregate_totals(
            "dim_store",
            stores_df,
            "bigint(NULL)",
            "total_revenue",
            "first_order_date",
            "last_order_date",
        ),
        _aggregate_totals(
            ORDER_VIEW,
            order_lines_df,
            "quantity",
            "revenue",
            "order_date",
            "order_date",
        ),
    )
    return reduce(DataFrame.unionByName, totals)


def _aggregate_totals(
    mart_name: str,
    df: DataFrame,
    units_expr: str,
    revenue_col: str,
    first_date_col: str,
    last_date_col: str,
) -> DataFrame:
    return df.selectExpr(
        f"'{mart_name}' AS mart",
        "count(*) AS row_count",
        f"sum({units_expr}) AS units",
        f"sum({revenue_col}) AS revenue",
        f"min({first_date_col}) AS first_date",
        f"max({last_date_col}) AS last_date",
    )
