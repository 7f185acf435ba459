"""Customer segmentation for targeted promotions, by category preference and by purchase behaviour."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.scope import aggregate_sales, filter_with_customer
from ordermill.operators.clustering import segment
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import with_row_numbers
from ordermill.sources.scratch import materialize
from ordermill.sources.table import Layout
from ordermill.sources.warehouse import Warehouse

NUM_SEGMENTS = 5
BEHAVIOUR_FEATURES = ("recency_days", "orders", "units", "total_spend")

_SEGMENT_MEANS_SCHEMA = {
    "segment": "int",
    "size": "bigint",
    "feature": "string",
    "mean": "double",
}
TASTE_SEGMENTS = Layout("marts/taste_segments", _SEGMENT_MEANS_SCHEMA)
BEHAVIOUR_SEGMENTS = Layout("marts/behaviour_segments", _SEGMENT_MEANS_SCHEMA)
BEHAVIOUR_SCALING = Layout(
    "marts/behaviour_scaling",
    {"feature": "string", "mean": "double", "deviation": "double"},
)


def segment_by_taste(
    lines: DataFrame, warehouse: Warehouse, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Segment customers by the share of their spend in each category, and store each segment's size and means."""
    spend = materialize(
        aggregate_sales(
            filter_with_customer(lines).filter("category <> ''"),
            "customer_id",
            "category",
        )
    )
    category_index = with_row_numbers(
        spend.select("category").distinct(), [], ["category"], "axis", "axes"
    )
    profiles = (
        lookup_join(spend, category_index, ["category"])
        .groupBy("customer_id", "axes")
        .agg(
            F.expr("sum(revenue) AS total_spend"),
            F.expr("min(struct(-revenue AS less, category)).category AS top_category"),
            F.expr(
                "map_from_entries(collect_list(struct(axis, double(revenue)))) AS amounts"
            ),
        )
        .filter("total_spend > 0")
        .selectExpr(
            "customer_id",
            "total_spend",
            "top_category",
            "transform(sequence(1, axes), axis -> coalesce(amounts[axis] / double(total_spend), 0)) AS profile",
        )
    )
    clusters = segment(profiles, k)
    means = _explode_centroids(clusters.segments).join(
        category_index.selectExpr("axis", "category AS feature"), "axis"
    )
    warehouse.table(TASTE_SEGMENTS).overwrite(means)
    return clusters.members.drop("profile")


def segment_by_behaviour(
    lines: DataFrame, warehouse: Warehouse, today: date, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Segment customers by recency, orders, units and spend, and store the scaling and each segment's size and means.

    Features are log-scaled so that an outlier such as a marketplace account does not dominate, then standardised.
    """
    customers = materialize(
        filter_with_customer(lines)
        .filter(F.col("order_date") <= today)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(today), F.max("order_date")).alias("recency_days"),
            F.expr("count(DISTINCT order_id) AS orders"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(revenue) AS total_spend"),
        )
    )
    log_exprs = {
        name: f"log1p(greatest(double({name}), 0))" for name in BEHAVIOUR_FEATURES
    }
    stats_sql = ", ".join(
        f"""struct('{name}' AS feature, avg({log_expr}) AS mean,
            if(min({log_expr}) < max({log_expr}), stddev_pop({log_expr}), 0) AS deviation)"""
        for name, log_expr in log_exprs.items()
    )
    scaling_table = warehouse.table(BEHAVIOUR_SCALING)
    scaling_table.overwrite(customers.selectExpr(f"inline(array({stats_sql}))"))
    feature_stats = {
        feature: (mean, stddev)
        for feature, mean, stddev in scaling_table.read().collect()
    }

    def standardise(name: str):
        mean, stddev = feature_stats[name]
        return (F.expr(log_exprs[name]) - mean) / stddev if stddev else F.lit(0.0)

    clusters = segment(
        customers.withColumn("profile", F.array(*map(standardise, BEHAVIOUR_FEATURES))),
        k,
    )
    feature = F.element_at(F.lit(list(BEHAVIOUR_FEATURES)), F.col("axis"))
    warehouse.table(BEHAVIOUR_SEGMENTS).overwrite(
        _explode_centroids(clusters.segments).withColumn("feature", feature)
    )
    return clusters.members.drop("profile")


def _explode_centroids(segments: DataFrame) -> DataFrame:
    return segments.selectExpr(
        "*", "posexplode(mean_profile) AS (place, mean)"
    ).withColumn("axis", F.col("place") + 1)
