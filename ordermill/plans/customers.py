"""Plans for customer analytics and data erasure."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import customers, segments
from ordermill.analytics.scope import TOP_N, filter_lines
from ordermill.functions.dates import Period
from ordermill.jobs import erasure
from ordermill.marts import core
from ordermill.plans.snapshot import REPORTING_DAY, REPORTING_PERIOD, Snapshot


def bulk_customers(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD, n: int = TOP_N
) -> DataFrame:
    """Return the top customers by units and by spend, with their largest order and favourite product."""
    return customers.find_bulk_buyers(
        filter_lines(Snapshot(spark, folder).silver, period), n
    )


def customer_orders(
    spark: SparkSession, folder: str, customer_id: str = "CUS-000000002"
) -> DataFrame:
    """Return all order lines for one customer, excluding PII."""
    return filter_lines(
        core.order_lines(Snapshot(spark, folder).silver), customer_id=customer_id
    )


def customer_segments(
    spark: SparkSession, folder: str, k: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers by their spend across product types."""
    snapshot = Snapshot(spark, folder)
    return segments.segment_by_taste(snapshot.silver, snapshot.warehouse(), k)


def customer_behaviour_segments(
    spark: SparkSession,
    folder: str,
    today: date = REPORTING_DAY,
    k: int = segments.NUM_SEGMENTS,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    snapshot = Snapshot(spark, folder)
    return segments.segment_by_behaviour(
        snapshot.silver, snapshot.warehouse(), today, k
    )


def similar_customers(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Return each customer's exact nearest neighbours within the same state."""
    return customers.find_most_similar_customers(Snapshot(spark, folder).silver, n)


def similar_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find one verified lookalike for nearly every customer who has one, without comparing all pairs."""
    return customers.find_lookalikes(Snapshot(spark, folder).silver)


def customer_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Build promotion audiences from the connected components of similar customers within each state."""
    return customers.build_audiences(Snapshot(spark, folder).silver)


def erase_customer_data(
    spark: SparkSession,
    folder: str,
    customer_ids: Sequence[str] = ("CUS-000000001", "CUS-000000002"),
) -> DataFrame:
    """Erase customers from copies of the raw, silver and dead-letter tables, and report what remains per load date."""
    warehouse = Snapshot(spark, folder).warehouse("raw", "silver", "dead_letter")
    return erasure.erase_customers(
        warehouse, erasure.create_customer_ids_df(spark, customer_ids)
    )
