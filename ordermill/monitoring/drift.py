"""Drift detection between the stored daily fact table and silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.marts import core

_MEASURES = "struct(orders, units, revenue, unique_customers)"


def daily_revenue_drift(stored_fact: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the order dates on which the stored fact differs from a recomputation from silver.

    Measures are compared per store and category, so drift is detected even if the daily totals match. Each row counts
    the fact's missing, extra and changed groups and includes both sides' total units and revenue for the date. A
    freshly rebuilt fact returns no rows. Neither input is modified.
    """
    stored = stored_fact.selectExpr(*core.FACT_KEY, f"{_MEASURES} AS stored")
    expected = core.daily_revenue(silver).selectExpr(
        *core.FACT_KEY, f"{_MEASURES} AS silver"
    )
    sides = ("stored", "silver")
    return (
        stored.unionByName(expected, allowMissingColumns=True)
        .groupBy(*core.FACT_KEY)
        .agg(*(F.max(side).alias(side) for side in sides))
        .groupBy("order_date")
        .agg(
            F.expr("count_if(stored IS NULL) AS missing_groups"),
            F.expr("count_if(silver IS NULL) AS extra_groups"),
            F.expr("count_if(stored <> silver) AS changed_groups"),
            *(
                F.expr(f"coalesce(sum({side}.units), 0) AS {side}_units")
                for side in sides
            ),
            *(
                F.expr(f"coalesce(sum({side}.revenue), 0) AS {side}_revenue")
                for side in sides
            ),
        )
        .filter("missing_groups + extra_groups + changed_groups > 0")
    )
