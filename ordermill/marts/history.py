"""Product history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.schemas import MONEY
from ordermill.sources.table import Layout

CATEGORY_HISTORY = Layout(
    "marts/dim_product_history",
    {
        "product_name": "string",
        "version": "int",
        "category": "string",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
        "units": "bigint",
        "revenue": MONEY,
    },
    cluster=("product_name", "version"),
)


def category_history(silver: DataFrame) -> DataFrame:
    """Build one product version per run of consecutive selling days with the same top category by order-line count.

    The windows process one row per product and day, so partition size is bounded by the date range, not sales volume.
    """
    sales_aggs = [F.sum("units").alias("units"), F.sum("revenue").alias("revenue")]
    daily_sales = (
        silver.filter("category <> ''")
        .withColumnRenamed("quantity", "units")
        .groupBy("product_name", "order_date", "category")
        .agg(F.count("*").alias("lines"), *sales_aggs)
        .groupBy("product_name", "order_date")
        .agg(
            F.expr("min(struct(-lines AS scarcity, category)).category AS category"),
            *sales_aggs
        )
    )
    product_window = Window.partitionBy("product_name").orderBy("order_date")
    versions = (
        daily_sales.withColumn(
            "changed",
            ~F.lag("category").over(product_window).eqNullSafe(F.col("category")),
        )
        .withColumn("version", F.count_if("changed").over(product_window).cast("int"))
        .groupBy("product_name", "version", "category")
        .agg(F.min("order_date").alias("valid_from"), *sales_aggs)
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("product_name").orderBy("version")
    )
    return (
        versions.withColumn("valid_to", F.date_sub(next_valid_from, 1))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*CATEGORY_HISTORY.schema)
    )
