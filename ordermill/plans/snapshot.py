"""Order feed snapshot: a folder with one Parquet table each for landing files, events, ledger, raw and silver."""

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.analytics.scope import filter_lines
from ordermill.functions.dates import Period
from ordermill.jobs import refresh
from ordermill.marts import core
from ordermill.session import run_concurrently
from ordermill.sources import paths, scratch
from ordermill.sources.landing import LandingZone
from ordermill.sources.warehouse import Warehouse

# As-of dates for the snapshot tables, used as the plans' default parameters.
FEED_START = date(2025, 7, 1)
FIRST_FULL_WEEK = FEED_START + timedelta(-FEED_START.weekday() % 7)
REPORTING_DAY = date(2026, 8, 20)
REPORTING_PERIOD = Period(date(2025, 6, 1), REPORTING_DAY)
LOADING_DAY = date(2026, 12, 3)
END_OF_LOADING_DAY = datetime(2026, 12, 4, tzinfo=UTC)

TABLES = {
    "landing_files": schemas.LANDING_FILES,
    "file_events": schemas.FILE_EVENTS,
    "processed_events": schemas.LEDGER,
    "status_updates": schemas.STATUS_UPDATES,
    "orders_raw": schemas.RAW,
    "orders_silver": schemas.SILVER,
    "orders_dead_letter": schemas.DEAD_LETTER,
}


def _table_property(name: str, warehouse_attr: str | None = None) -> property:
    def read_table(self: "Snapshot") -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if warehouse_attr and not paths.exists(self.spark, path):
            warehouse = Warehouse(self.spark, self.folder)
            if warehouse.exists():
                return getattr(warehouse, warehouse_attr).read()
        return self.spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(path)

    return property(read_table, doc=f"The snapshot's ``{name}`` table.")


class Snapshot:
    """Read-only access to a snapshot, with helpers to create working copies in this run's scratch folder.

    A warehouse folder can also be read as a snapshot of its ledger, raw, silver and dead-letter tables, so reports
    run against either.
    """

    landing_files = _table_property("landing_files")
    file_events = _table_property("file_events")
    status_updates = _table_property("status_updates")
    ledger = _table_property("processed_events", "ledger")
    raw = _table_property("orders_raw", "raw")
    silver = _table_property("orders_silver", "silver")
    dead_letter = _table_property("orders_dead_letter", "dead_letter")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def order_lines(self, period: Period | None = None) -> DataFrame:
        """Return the order view, optionally for one period. A warehouse scans only loads with matching order dates."""
        warehouse = Warehouse(self.spark, self.folder)
        return core.order_lines(
            warehouse.lines_ordered_in(period)
            if warehouse.exists()
            else filter_lines(self.silver, period)
        )

    @property
    def unit_costs(self) -> DataFrame | None:
        """The snapshot's optional ``product_costs`` table, or the costs stored in a warehouse."""
        for path in paths.existing_children(
            self.spark, self.folder, ["product_costs.parquet"]
        ):
            return self.spark.read.parquet(path)
        return Warehouse(self.spark, self.folder).unit_costs()

    @property
    def marts(self) -> core.Marts:
        """The marts stored in a warehouse. Snapshots store no marts, so theirs are derived from silver."""
        warehouse = Warehouse(self.spark, self.folder)
        if warehouse.daily_revenue.exists():
            return refresh.read_marts(warehouse)
        return core.derive_marts(self.silver, self.unit_costs)

    def warehouse(self, *tables: str) -> Warehouse:
        """Create a warehouse seeded with copies of the given tables (any of raw, silver, dead_letter and ledger)."""
        warehouse = Warehouse(self.spark, scratch.new_path(self.spark, "warehouse"))
        run_concurrently(
            self.spark,
            *(
                partial(getattr(warehouse, name).append, getattr(self, name))
                for name in tables
            ),
        )
        return warehouse

    def empty_landing(self) -> LandingZone:
        """Create an empty landing zone. Snapshot objects uploaded to it keep their original upload times."""
        return LandingZone(
            self.spark, scratch.new_path(self.spark, "landing"), self.landing_files
        )

    def landing(self) -> LandingZone:
        """Create a landing zone containing all of the snapshot's objects as files."""
        landing = self.empty_landing()
        landing.upload(self.landing_files)
        return landing

    def site(self, *tables: str) -> tuple[LandingZone, Warehouse]:
        """Create a :meth:`landing` zone and a :meth:`warehouse` concurrently."""
        landing, warehouse = run_concurrently(
            self.spark, self.landing, partial(self.warehouse, *tables)
        )
        return landing, warehouse
