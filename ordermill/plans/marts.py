"""Plans that build the marts from silver, by full refresh or incrementally."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import collect_distinct_dates
from ordermill.jobs import refresh
from ordermill.marts import core, history, incremental, rollups
from ordermill.monitoring import drift
from ordermill.operators.partitioning import ensure_scan_parallelism
from ordermill.plans.snapshot import Snapshot
from ordermill.sources.scratch import materialize
from ordermill.sources.table import Layout
from ordermill.sources.warehouse import DAILY_REVENUE, DIM_PRODUCT, DIM_STORE

FIRST_BUILD_BEFORE = date(2026, 8, 1)
WITHDRAWN_LOAD = date(2026, 5, 17)


def _write_and_read_mart(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    derive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    table = snapshot.warehouse().table(layout)
    table.overwrite(derive(snapshot.silver))
    return table.read()


def fct_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return revenue by order date, store and category."""
    return _write_and_read_mart(spark, folder, DAILY_REVENUE, core.daily_revenue)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the product dimension."""
    return _write_and_read_mart(spark, folder, DIM_PRODUCT, core.dim_product)


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the store dimension."""
    return _write_and_read_mart(spark, folder, DIM_STORE, core.dim_store)


def product_category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each product's category history."""
    return _write_and_read_mart(
        spark, folder, history.CATEGORY_HISTORY, history.category_history
    )


def customer_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily rollup with sketches, and estimate monthly order and customer counts from the rollup alone."""
    return rollups.monthly_reach(
        _write_and_read_mart(spark, folder, rollups.DAILY_REACH, rollups.daily_reach)
    )


def revenue_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by day, week and month, per store and overall, with exact distinct counts."""
    return rollups.sales_by_grain(
        ensure_scan_parallelism(Snapshot(spark, folder).silver)
    )


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return a live view of the silver table that hides PII."""
    warehouse = Snapshot(spark, folder).warehouse("silver")
    refresh.publish_order_view(warehouse)
    return refresh.order_view(warehouse)


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all marts from the silver table, and return each mart's totals."""
    warehouse = Snapshot(spark, folder).warehouse("silver")
    refresh.rebuild_marts(warehouse)
    return refresh.compute_mart_totals(warehouse)


def _simulate_incremental_updates(
    snapshot: Snapshot,
    layout: Layout,
    keys: list[str],
    update_mart: Callable,
    built_before: date,
    withdrawn: date,
) -> DataFrame:
    """Build a mart from the early loads, merge in the later ones, roll back one load, and label the changes."""
    warehouse = snapshot.warehouse()
    silver = snapshot.silver
    load_date = F.col("load_date")
    mart = warehouse.table(layout)
    update_mart(warehouse, silver.filter(load_date < built_before), None)
    initial_build = materialize(mart.read())
    update_mart(
        warehouse,
        silver,
        collect_distinct_dates(silver.filter(load_date >= built_before)),
    )
    update_mart(warehouse, silver.filter(load_date != withdrawn), [withdrawn])
    measures = [
        name
        for name, data_type in layout.schema.items()
        if name not in keys and data_type != "string"
    ]
    return incremental.label_changes(initial_build, mart.read(), keys, measures)


def fct_daily_revenue_incremental(
    spark: SparkSession,
    folder: str,
    built_before: date = FIRST_BUILD_BEFORE,
    withdrawn: date = WITHDRAWN_LOAD,
) -> DataFrame:
    """Return the daily revenue fact after merging later loads and rolling back one load, with each row's ``change``."""
    update_mart = incremental.update_daily_revenue
    return _simulate_incremental_updates(
        Snapshot(spark, folder),
        DAILY_REVENUE,
        list(core.FACT_KEY),
        update_mart,
        built_before,
        withdrawn,
    )


def dim_product_incremental(
    spark: SparkSession,
    folder: str,
    built_before: date = FIRST_BUILD_BEFORE,
    withdrawn: date = WITHDRAWN_LOAD,
) -> DataFrame:
    """Return the product dimension after merging later loads and rolling back one load, with each row's ``change``."""
    update_mart = incremental.update_dim_product
    return _simulate_incremental_updates(
        Snapshot(spark, folder),
        DIM_PRODUCT,
        ["product_name"],
        update_mart,
        built_before,
        withdrawn,
    )


def dim_store_incremental(
    spark: SparkSession,
    folder: str,
    built_before: date = FIRST_BUILD_BEFORE,
    withdrawn: date = WITHDRAWN_LOAD,
) -> DataFrame:
    """Return the store dimension after merging later loads and rolling back one load, with each row's ``change``."""
    update_mart = incremental.update_dim_store
    return _simulate_incremental_updates(
        Snapshot(spark, folder),
        DIM_STORE,
        ["store_name"],
        update_mart,
        built_before,
        withdrawn,
    )


def mart_drift(
    spark: SparkSession,
    folder: str,
    built_before: date = FIRST_BUILD_BEFORE,
    withdrawn: date = WITHDRAWN_LOAD,
) -> DataFrame:
    """Find order dates where a fact table built from the early loads differs from silver after a load is rolled back."""
    snapshot = Snapshot(spark, folder)
    load_date = F.col("load_date")
    fact_table = snapshot.warehouse().daily_revenue
    fact_table.overwrite(
        core.daily_revenue(snapshot.silver.filter(load_date < built_before))
    )
    return drift.daily_revenue_drift(
        fact_table.read(), snapshot.silver.filter(load_date != withdrawn)
    )
