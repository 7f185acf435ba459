"""Detect duplicate lines within a load and duplicate orders across loads.

Both checks aggregate first and join the small result back. A window partitioned by order id would be skewed: all
lines without an id, or all duplicates of one line, would go to a single task.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import is_in_dates
from ordermill.functions.text import title_case, trim
from ordermill.operators.joins import (
    lookup_join,
    semi_join,
    bloom_prefilter,
    sparse_lookup_join,
)
from ordermill.operators.partitioning import ensure_scan_parallelism
from ordermill.operators.ranking import first_per_group, with_row_numbers
from ordermill.quality.rules import Policy
from ordermill.schemas import SOURCE_COLUMNS
from ordermill.sources.scratch import materialize

LINE_KEY = ("load_date", "order_id", "product_key")
DEDUPE_ORDER = ("loaded_at", "source_file", "row_ordinal")


def _product_key(policy: Policy) -> Column:
    return (
        F.col("product_name")
        if policy.duplicate_key == "raw"
        else title_case(trim("product_name"))
    )


def line_keys(raw: DataFrame, policy: Policy) -> DataFrame:
    """Select the deduplication key and ordering columns needed to detect later duplicates of raw lines."""
    return raw.withColumn("product_key", _product_key(policy)).select(
        *LINE_KEY, *DEDUPE_ORDER
    )


def mark_duplicates(
    raw: DataFrame, policy: Policy, previous_keys: DataFrame | None = None
) -> DataFrame:
    """Add ``is_repeat``, which is true for all but the first line per load date, order and product.

    ``previous_keys`` holds the :func:`line_keys` of previously validated lines that are not in ``raw``.
    """
    keys = line_keys(raw, policy)
    if previous_keys is not None:
        keys = keys.unionByName(bloom_prefilter(previous_keys, keys.select(*LINE_KEY)))
    sort_key = F.struct(*DEDUPE_ORDER)
    key_stats = keys.groupBy(*LINE_KEY).agg(
        F.min(sort_key).alias("first_copy"), F.count("*").alias("copies")
    )
    first_occurrences = materialize(key_stats.filter("copies > 1").drop("copies"))
    keyed = ensure_scan_parallelism(raw).withColumn("product_key", _product_key(policy))
    joined = sparse_lookup_join(keyed, first_occurrences, LINE_KEY, "load_date")
    is_duplicate = F.col("first_copy").isNotNull() & (F.col("first_copy") != sort_key)
    return joined.withColumn("is_repeat", is_duplicate).drop(
        "product_key", "first_copy"
    )


def find_blocked_orders(
    validated: DataFrame, silver: DataFrame, replaced_dates: Collection[date]
) -> DataFrame:
    """Return the ``(order_id, load_date)`` pairs whose order would already be in silver under another load date.

    Equivalent to validating the load dates sequentially in ascending order, without the loop. Each date is checked
    against existing rows for all other retained dates, existing rows for later ``replaced_dates``, and rows accepted
    on earlier dates. An order is therefore accepted on the first date that has a valid line and no conflicting
    existing row, and is blocked on every later date.
    """
    order_loads = (
        validated.filter("order_id IS NOT NULL")
        .groupBy("order_id", "load_date")
        .agg(F.bool_or(F.size("failure_reasons") == 0).alias("has_clean_line"))
    )
    existing_orders = (
        silver.withColumn("replaced", is_in_dates("load_date", replaced_dates))
        .groupBy("order_id")
        .agg(
            F.expr("min(load_date) FILTER (WHERE NOT replaced) AS first_staying"),
            F.expr("max(load_date) AS last_stored"),
        )
    )
    has_conflict = F.expr(
        "(first_staying < load_date OR last_stored > load_date) IS TRUE"
    )
    first_accepted = F.min(
        F.when(F.col("has_clean_line") & ~has_conflict, F.col("load_date"))
    )
    return materialize(
        order_loads.join(existing_orders, "order_id", "left")
        .withColumn("accepted_on", first_accepted.over(Window.partitionBy("order_id")))
        .filter(has_conflict | (F.col("load_date") > F.col("accepted_on")))
        .select("order_id", "load_date")
    )


def rank_duplicates(raw: DataFrame) -> DataFrame:
    """Return every line duplicated within its load, with its rank in the group and a reference to the retained line."""
    key = ["load_date", "order_id", "product_name"]
    duplicate_keys = materialize(
        raw.groupBy(*key).count().filter("count > 1").drop("count")
    )
    duplicates = materialize(
        semi_join(raw, duplicate_keys).select(
            *key, *DEDUPE_ORDER, F.array(*SOURCE_COLUMNS).alias("cells")
        )
    )
    retained = first_per_group(duplicates, key, DEDUPE_ORDER).selectExpr(
        *key,
        "source_file AS kept_file",
        "row_ordinal AS kept_ordinal",
        "cells AS kept_cells",
    )
    return lookup_join(
        with_row_numbers(duplicates, key, DEDUPE_ORDER, "copy_rank", "copies"),
        retained,
        key,
    ).selectExpr(
        "source_file",
        "row_ordinal",
        *key,
        "copy_rank",
        "copies",
        "kept_file",
        "kept_ordinal",
        "cells <=> kept_cells AS same_values",
    )


def orders_in_other_loads(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Return incoming orders that already exist in silver under another load date, with line counts for both sides.

    Both sides are first aggregated to one row per order and date, so join fan-out is bounded by the number of dates.
    """
    incoming = raw.groupBy("load_date", "order_id").agg(F.count("*").alias("raw_lines"))
    existing = (
        bloom_prefilter(silver, raw.select("order_id"))
        .groupBy(F.col("load_date").alias("other_load"), "order_id")
        .agg(F.count("*").alias("lines"))
    )
    return (
        incoming.join(existing, "order_id")
        .filter("other_load <> load_date")
        .groupBy("load_date", "order_id", "raw_lines")
        .agg(
            F.sum("lines").alias("silver_lines"),
            F.min("other_load").alias("first_other_load"),
            F.max("other_load").alias("last_other_load"),
        )
    )
