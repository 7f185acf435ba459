"""Erase customers' personal data from the raw, silver and dead-letter tables while preserving sales data."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import collect_distinct_dates
from ordermill.functions.text import trim
from ordermill.jobs import refresh
from ordermill.monitoring.dead_letters import with_source_fields
from ordermill.operators.joins import (
    semi_join,
    bloom_prefilter,
    sparse_lookup_join,
    without,
)
from ordermill.schemas import PERSONAL_COLUMNS
from ordermill.session import run_concurrently
from ordermill.sources import scratch
from ordermill.sources.table import Table
from ordermill.sources.warehouse import Warehouse

ERASED_COLUMNS = ("customer_id", *PERSONAL_COLUMNS)


def create_customer_ids_df(
    spark: SparkSession, customer_ids: Sequence[str]
) -> DataFrame:
    """Build the input DataFrame for :func:`erase_customers` from a small list of ids."""
    return spark.range(1).select(
        F.explode(F.lit(list(customer_ids)).cast("array<string>")).alias("customer_id")
    )


def erase_customers(warehouse: Warehouse, customer_ids_df: DataFrame) -> DataFrame:
    """Null out id, e-mail, city and zip for the customers in a single-column DataFrame, then rebuild the marts.

    Ids are trimmed and uppercased before matching. Only affected load date partitions are rewritten, and no rows are
    deleted or revalidated. The job is idempotent: a rerun completes an interrupted run, and later runs erase nothing.

    Returns:
        One row per ``table_name`` and ``load_date`` with ``rows_erased`` and the post-erasure ``row_count`` and
        ``personal_values_left``.
    """

    def erase_from_all_tables() -> DataFrame:
        normalized_ids_df = customer_ids_df.select(
            F.upper(trim(customer_ids_df.columns[0])).alias("_customer")
        )
        normalized_ids_df = scratch.materialize(normalized_ids_df.dropna().distinct())
        tables = {
            "orders_raw": warehouse.raw,
            "orders_silver": warehouse.silver,
            "orders_dead_letter": warehouse.dead_letter,
        }
        erasure_tasks = (
            partial(_erase_from_table, warehouse, name, table, normalized_ids_df)
            for name, table in tables.items()
        )
        reports = run_concurrently(warehouse.spark, *erasure_tasks)
        refresh.rebuild_marts(warehouse)
        return reduce(DataFrame.unionByName, reports)

    return scratch.result_of(warehouse.spark, erase_from_all_tables)


def _with_personal_fields(df: DataFrame) -> DataFrame:
    """Add the normalised id as ``_customer``, first extracting the personal fields from JSON for dead-letter rows."""
    df = with_source_fields(df, ERASED_COLUMNS) if "raw_row" in df.columns else df
    return df.withColumn("_customer", F.upper(trim("customer_id")))


def _build_erasure_expressions(df: DataFrame) -> dict[str, Column]:
    if "raw_row" not in df.columns:
        return dict.fromkeys(ERASED_COLUMNS, F.lit(None))
    fields = F.from_json("raw_row", "map<string, variant>")
    return {
        "raw_row": F.to_json(
            F.transform_values(
                fields, lambda name, value: F.when(~name.isin(*ERASED_COLUMNS), value)
            )
        )
    }


def _erase_from_table(
    warehouse: Warehouse, name: str, table: Table, listed: DataFrame
) -> DataFrame:
    # A failure mid-overwrite can lose a partition, so redacted rows stay staged until every partition is replaced.
    # Staging preserves their existing grouping by load date, so writing them back needs no shuffle.
    staging_layout = replace(
        table.layout, partition=None, cluster=(), locator=None, in_runs=False
    )
    staging_table = warehouse.table(
        replace(staging_layout, name=f"meta/erasing/{name}")
    )
    if not staging_table.read().isEmpty():
        table.overwrite_partitions(
            without(staging_table.read(), table.read().select("load_date").distinct())
        )
    matched_df = semi_join(
        bloom_prefilter(_with_personal_fields(table.read()), listed), listed
    )
    erased_counts_df = scratch.materialize(
        matched_df.groupBy("load_date").agg(F.count("*").alias("rows_erased"))
    )
    if load_dates := collect_distinct_dates(erased_counts_df):
        partitions_df = _with_personal_fields(table.read(load_dates))
        flagged_df = sparse_lookup_join(
            partitions_df,
            listed.withColumn("_listed", F.lit(True)),
            ["_customer"],
            "load_date",
        )
        should_erase = F.col("_listed")
        redacted_columns = {
            field: F.when(should_erase, redacted).otherwise(F.col(field))
            for field, redacted in _build_erasure_expressions(flagged_df).items()
        }
        staging_table.overwrite(flagged_df.withColumns(redacted_columns))
        table.overwrite_partitions(staging_table.read())
    staging_table.truncate()
    remaining_count = F.expr(
        " + ".join(f"count({field})" for field in ERASED_COLUMNS)
    ).alias("personal_values_left")
    counts_after_df = (
        _with_personal_fields(table.read())
        .groupBy("load_date")
        .agg(F.count("*").alias("row_count"), remaining_count)
    )
    report_df = (
        counts_after_df.join(erased_counts_df, "load_date", "left")
        .fillna(0)
        .withColumn("table_name", F.lit(name))
    )
    return report_df.select(
        "table_name", "load_date", "rows_erased", "row_count", "personal_values_left"
    )
