"""Streaming queries over order lines: screening, the daily revenue fact table and rejection monitoring."""

import itertools
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill import schemas
from ordermill.functions.dates import collect_distinct_dates, utc_today
from ordermill.marts.core import FACT_KEY
from ordermill.monitoring import dead_letters
from ordermill.operators.joins import without
from ordermill.quality import duplicates, rulebook, screening
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialize
from ordermill.sources.table import Layout, Table
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import runtime

SEEN_LINES = Layout(
    "meta/seen_lines",
    {"order_id": "string", "product_key": "string"} | schemas.AUDIT,
    "load_date",
)
REJECTION_WINDOWS = Layout(
    "meta/rejection_windows",
    {
        "as_of": "date",
        "reason": "string",
        "count_rejected": "bigint",
        "count_on_day": "bigint",
    },
)


def screen(
    raw: DataFrame,
    warehouse: Warehouse,
    today: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate raw order lines and route them to the silver or dead-letter table.

    Lines must arrive in load order, but batch boundaries are arbitrary. Each line is validated once. Deduplication
    state is stored in tables: ``SEEN_LINES`` for duplicates within a load date, and silver for previously accepted
    orders. Each batch uses the currently active rules and, unless ``today`` is given, the current UTC date.
    """
    seen_lines = warehouse.table(SEEN_LINES)
    batches_since_start = itertools.count()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        may_be_replay = next(batches_since_start) == 0
        load_dates = collect_distinct_dates(batch_df)
        if not load_dates:
            return

        def append_missing(table: Table, df: DataFrame) -> None:
            if may_be_replay:
                df = without(
                    df, table.read(load_dates).select("source_file", "row_ordinal")
                )
            table.append(df)

        # Silver rows with later load dates can only come from an interrupted attempt at this batch.
        history = warehouse.silver.read().filter(F.col("load_date") <= load_dates[0])
        run_date, (version, policy) = today or utc_today(), rulebook.in_force(warehouse)
        screened = materialize(
            screening.screen(
                batch_df, history, [], run_date, policy, seen_lines.read(load_dates)
            )
        )
        run_concurrently(
            warehouse.spark,
            lambda: append_missing(warehouse.silver, screening.silver_rows(screened)),
            lambda: append_missing(
                warehouse.dead_letter, screening.dead_letter_rows(screened)
            ),
            lambda: append_missing(seen_lines, duplicates.line_keys(batch_df, policy)),
        )
        rulebook.note_screening(warehouse, load_dates, version)

    return runtime.start(
        runtime.per_batch(raw, process_batch), warehouse, "screening", interval
    )


def maintain_daily_revenue(
    silver: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact daily revenue aggregates from accepted lines, which may arrive out of order.

    Streaming does not support distinct counts, so order and customer IDs are deduplicated first, then counted in the
    same aggregation that sums units and revenue. Updated groups are upserted into the fact table.
    """
    stacked_ids = silver.selectExpr(
        *FACT_KEY, "stack(2, true, order_id, false, customer_id) AS (is_order, id)"
    )
    first_occurrences = stacked_ids.filter("id IS NOT NULL").dropDuplicates().drop("id")
    daily_revenue = (
        silver.select(*FACT_KEY, "quantity", "revenue")
        .unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy(*FACT_KEY)
        .agg(
            F.expr("count_if(is_order) AS orders"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("count_if(NOT is_order) AS unique_customers"),
        )
    )
    writer = runtime.per_batch(
        daily_revenue,
        lambda updates, _: warehouse.daily_revenue.merge(updates, FACT_KEY),
    )
    return runtime.start(
        writer.outputMode("update"), warehouse, "daily_revenue", interval
    )


def monitor_rejections(
    dead_letter: DataFrame,
    warehouse: Warehouse,
    days: int = dead_letters.LOOKBACK_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily and rolling rejection counts per reason in ``REJECTION_WINDOWS``.

    Each window covers a date and the preceding ``days`` days. The state has only one row per date and reason, so it
    is written in full after each batch.
    """
    windows = (
        dead_letters.explode_reasons(dead_letter)
        .withColumn("age", F.expr(f"explode(sequence(0, {days}))"))
        .groupBy(F.expr("date_add(load_date, age) AS as_of"), "reason")
        .agg(
            F.expr("count(*) AS count_rejected"),
            F.expr("count_if(age = 0) AS count_on_day"),
        )
    )
    writer = runtime.per_batch(
        windows, lambda counts, _: warehouse.table(REJECTION_WINDOWS).overwrite(counts)
    )
    return runtime.start(
        writer.outputMode("complete"), warehouse, "rejection_monitor", interval
    )
