"""Warehouse tables for a single order feed, stored under one root directory."""

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.dates import Period
from ordermill.sources import paths
from ordermill.sources.table import Layout, Table

DIMENSION_BUCKETS = 16

RAW = Layout(
    "raw/orders_raw",
    schemas.RAW,
    "load_date",
    cluster=("source_file", "row_ordinal"),
    locator="source_file",
    in_runs=True,
)
OPTIONAL_COLUMNS = Layout("meta/optional_columns", {"column_name": "string"})

# Partitioned by load date because reloads overwrite by load date. Order date filters prune partitions through the
# partition index, and the sort order lets both order date and store filters skip row groups.
SILVER = Layout(
    "silver/orders",
    schemas.SILVER,
    "load_date",
    cluster=("order_date", "store_name"),
    required=("order_id", "order_date"),
    locator="order_date",
    in_runs=True,
)
DEAD_LETTER = Layout(
    "silver/orders_dead_letter", schemas.DEAD_LETTER, "load_date", in_runs=True
)
LEDGER = Layout(
    "meta/processed_events",
    schemas.LEDGER,
    "period",
    derived_from="unix_seconds(processed_at) div (30 * 86400)",
    cluster=("file_name",),
)
PRODUCT_COSTS = Layout("meta/product_costs", schemas.PRODUCT_COSTS)
DAILY_REVENUE = Layout(
    "marts/fct_daily_revenue",
    schemas.DAILY_REVENUE,
    "order_date",
    cluster=("store_name",),
)
DIM_PRODUCT = Layout(
    "marts/dim_product",
    schemas.DIM_PRODUCT,
    "bucket",
    derived_from=f"pmod(xxhash64(product_name), {DIMENSION_BUCKETS})",
    cluster=("product_name",),
)
DIM_STORE = Layout(
    "marts/dim_store",
    schemas.DIM_STORE,
    "bucket",
    derived_from=f"pmod(xxhash64(store_name), {DIMENSION_BUCKETS})",
    cluster=("store_name",),
)


class Warehouse:
    """Raw, silver, dead-letter, ledger and mart tables. All state is stored under ``root``; no metastore is needed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = paths.qualify(spark, root)
        self.silver = self.table(SILVER)
        self.dead_letter = self.table(DEAD_LETTER)
        self.ledger = self.table(LEDGER)
        self.daily_revenue = self.table(DAILY_REVENUE)
        self.dim_product = self.table(DIM_PRODUCT)
        self.dim_store = self.table(DIM_STORE)

    def exists(self) -> bool:
        """Return whether the ledger, raw or silver table exists."""
        return bool(
            paths.existing_children(
                self.spark, self.root, (LEDGER.name, RAW.name, SILVER.name)
            )
        )

    def table(self, layout: Layout) -> Table:
        """Return the table in this warehouse with the given layout."""
        return Table(self.spark, self.root, layout)

    @property
    def raw(self) -> Table:
        """The raw table with its optional columns, which read as null in files written before they were added."""
        return self.table(
            replace(
                RAW,
                schema=RAW.schema | dict.fromkeys(self.optional_columns(), "string"),
            )
        )

    def lines_ordered_in(self, period: Period | None) -> DataFrame:
        """Read silver lines with an order date in ``period`` (all if ``None``), scanning only matching partitions."""
        if period is None:
            return self.silver.read()
        return self.silver.read_located(
            lambda index_df: index_df.filter(period.holds())
        ).filter(period.holds())

    def unit_costs(self) -> DataFrame | None:
        """Return each product's unit cost, or ``None`` if the cost table does not exist."""
        costs_table = self.table(PRODUCT_COSTS)
        return costs_table.read() if costs_table.exists() else None

    def optional_columns(self) -> list[str]:
        """Return the source columns added by :meth:`add_source_column`."""
        columns_table = self.table(OPTIONAL_COLUMNS)
        return (
            sorted(name for (name,) in columns_table.read().collect())
            if columns_table.exists()
            else []
        )

    def add_source_column(self, name: str) -> None:
        """Register an optional column to load from future files that contain it. Existing rows are not rewritten."""
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name) or name in schemas.RAW:
            raise ValueError(f"Not a new lower-case column name: {name!r}")
        if name not in self.optional_columns():
            self.table(OPTIONAL_COLUMNS).append(
                self.spark.range(0, 1, 1, 1).select(F.lit(name).alias("column_name"))
            )

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of a stream that writes to this warehouse."""
        return f"{self.root}/checkpoints/{name}"
