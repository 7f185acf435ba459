"""Load monitoring: completeness, data quality and cross-table reconciliation."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.ingest import ledger


def _count_rows_by_key(key: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Count each table's rows per key, using a union and one partial aggregation to avoid chained outer joins."""
    tagged_dfs = (
        df.selectExpr(key, f"'{name}' AS origin") for name, df in tables.items()
    )
    count_exprs = (F.expr(f"count_if(origin = '{name}') AS {name}") for name in tables)
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(key).agg(*count_exprs)


def load_audit(silver: DataFrame, today: date, lookback_days: int = 30) -> DataFrame:
    """Summarize files, accepted rows and load times per load date, starting ``lookback_days`` before ``today``."""
    recent = silver.filter(F.col("load_date") >= today - timedelta(lookback_days))
    return recent.groupBy("load_date").agg(
        F.expr("count(DISTINCT source_file) AS files_loaded"),
        F.expr("count(*) AS total_rows"),
        F.expr("min(loaded_at) AS first_load_time"),
        F.expr("max(loaded_at) AS last_load_time"),
    )


def missing_days(*tables: DataFrame) -> DataFrame:
    """Return dates between the first and last load with no rows in any table, with each gap's start and length."""
    load_dates = reduce(
        DataFrame.unionByName, (df.select("load_date") for df in tables)
    ).distinct()
    gaps = load_dates.selectExpr(
        "date_add(load_date, 1) AS gap_start",
        "datediff(lead(load_date) OVER (ORDER BY load_date), load_date) - 1 AS gap_days",
    )
    return gaps.filter("gap_days > 0").selectExpr(
        "explode(transform(sequence(0, gap_days - 1), offset -> date_add(gap_start, offset))) AS missing_date",
        "gap_start",
        "gap_days",
    )


def reject_rate_trend(
    silver: DataFrame, dead_letter: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compare each load date's reject rate with the pooled rate of the preceding ``window_days`` calendar days."""
    trailing_window = Window.orderBy(F.unix_date("load_date")).rangeBetween(
        -window_days, -1
    )
    total = F.col("accepted") + F.col("rejected")
    return (
        _count_rows_by_key("load_date", {"accepted": silver, "rejected": dead_letter})
        .withColumn("reject_rate", F.col("rejected") / total)
        .withColumn(
            "prior_week_rate",
            F.sum("rejected").over(trailing_window)
            / F.sum(total).over(trailing_window),
        )
        .withColumn("rate_ratio", F.try_divide("reject_rate", "prior_week_rate"))
    )


def flag_counts(silver: DataFrame) -> DataFrame:
    """Return the line count, revenue and share of daily lines per load date and stored data quality flag."""
    flag_set_totals = silver.groupBy("load_date", "dq_flags").agg(
        F.expr("count(*) AS lines"), F.expr("sum(revenue) AS revenue")
    )
    return (
        flag_set_totals.withColumn(
            "all_lines", F.sum("lines").over(Window.partitionBy("load_date"))
        )
        .withColumn("flag", F.explode(F.array_distinct("dq_flags")))
        .filter("flag IS NOT NULL")
        .groupBy("load_date", "flag")
        .agg(
            F.expr("sum(lines) AS flagged_lines"),
            F.expr("sum(revenue) AS flagged_revenue"),
            F.expr("sum(lines) / max(all_lines) AS line_share"),
        )
    )


def reconciliation(
    runs: DataFrame, raw: DataFrame, silver: DataFrame, dead_letter: DataFrame
) -> DataFrame:
    """Reconcile each file across the ledger, raw, silver and dead-letter tables, reporting the first discrepancy."""
    data_tables = {
        "raw_rows": raw,
        "silver_rows": silver,
        "dead_letter_rows": dead_letter,
    }
    tables = {"runs": runs, "good_runs": runs.filter(ledger.has_succeeded())}
    tables |= {
        name: df.withColumnRenamed("source_file", "file_name")
        for name, df in data_tables.items()
    }
    return _count_rows_by_key("file_name", tables).selectExpr(
        "file_name",
        "runs",
        *data_tables,
        """CASE WHEN runs = 0 THEN 'not_in_ledger'
                WHEN good_runs = 0 THEN 'unfinished'
                WHEN raw_rows + silver_rows + dead_letter_rows = 0 THEN 'no_rows'
                WHEN raw_rows = 0 THEN 'raw_expired'
                WHEN silver_rows + dead_letter_rows = 0 THEN 'unscreened'
                WHEN raw_rows <> silver_rows + dead_letter_rows THEN 'mismatch'
                ELSE 'balanced' END AS finding""",
    )
