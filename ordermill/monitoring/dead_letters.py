"""Dead-letter analysis: failure reasons, rejected values and order recovery."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ranking import top_per_group
from ordermill.quality.rules import STANDARD_POLICY, Policy
from ordermill.schemas import SOURCE_COLUMNS, to_ddl
from ordermill.sources import paths

LOOKBACK_DAYS = 7

# Match the source feed's CSV dialect: quotes are escaped by doubling and whitespace is preserved.
_SOURCE_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def explode_reasons(dead_letter: DataFrame) -> DataFrame:
    """Return one row per rejected row and failure ``reason``."""
    return dead_letter.withColumn("reason", F.explode("failure_reasons")).filter(
        "reason IS NOT NULL"
    )


def reasons_by_day(
    dead_letter: DataFrame, today: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count rejections per load date and reason, starting ``lookback_days`` before ``today``."""
    recent = dead_letter.filter(F.col("load_date") >= today - timedelta(lookback_days))
    return (
        explode_reasons(recent)
        .groupBy("load_date", "reason")
        .agg(F.count("*").alias("count_rejected"))
    )


def top_reasons(
    dead_letter: DataFrame, today: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Rank recent failure reasons by frequency; ties share a rank.

    The unpartitioned window is safe because its input has only one row per quality rule.
    """
    daily_counts = reasons_by_day(dead_letter, today, lookback_days)
    counts = daily_counts.groupBy("reason").agg(
        F.expr("sum(count_rejected) AS count_rejected")
    )
    return counts.withColumn(
        "reason_rank", F.expr("rank() OVER (ORDER BY count_rejected DESC)")
    )


def inspection_sample(dead_letter: DataFrame, n: int = 10) -> DataFrame:
    """Return a deterministic sample of up to ``n`` rejected rows per load date, with the date's total count."""
    totals = dead_letter.groupBy("load_date").agg(F.count("*").alias("rejected_rows"))
    sample = top_per_group(
        dead_letter,
        ["load_date"],
        ["source_file", "raw_row", "failure_reasons"],
        n,
        "sample_no",
    )
    return sample.join(totals, "load_date").select(
        "load_date",
        "sample_no",
        "rejected_rows",
        "source_file",
        "raw_row",
        "failure_reasons",
    )


def with_source_fields(
    dead_letter: DataFrame, fields: tuple[str, ...] = SOURCE_COLUMNS
) -> DataFrame:
    """Add source columns parsed from ``raw_row`` as strings. All are null if the JSON is malformed or truncated."""
    schema = to_ddl(dict.fromkeys([*fields, "_unreadable"], "string"))
    parsed = F.from_json(
        "raw_row",
        schema,
        {"columnNameOfCorruptRecord": "_unreadable", "allowSingleQuotes": "false"},
    )
    # Wrap in a generator so the JSON is parsed once; a plain column would be re-parsed for each filter on it.
    parsed_df = dead_letter.withColumn("parsed", F.explode_outer(F.array(parsed)))
    is_valid_json = r"parsed._unreadable IS NULL AND (endswith(raw_row, '}') OR raw_row RLIKE r'}\s+\z')"
    field_exprs = (
        f"if({is_valid_json}, parsed.{name}, NULL) AS {name}" for name in fields
    )
    return parsed_df.selectExpr(*dead_letter.columns, *field_exprs)


def root_causes(
    dead_letter: DataFrame, n: int = 5, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the top ``n`` raw values failing each single-field rule, with their share of its rejections."""
    field_by_reason = {rule.code: rule.field for rule in policy.rules if rule.field}
    raw_value = F.coalesce(
        *(
            F.when(F.col("reason") == code, F.col(field))
            for code, field in field_by_reason.items()
        )
    )
    field_failures = dead_letter.filter(
        F.arrays_overlap("failure_reasons", F.lit(list(field_by_reason)))
    )
    value_counts = (
        explode_reasons(
            with_source_fields(
                field_failures, tuple(dict.fromkeys(field_by_reason.values()))
            )
        )
        .filter(F.col("reason").isin(*field_by_reason))
        .groupBy("reason", raw_value.alias("raw_value"))
        .agg(F.count("*").alias("row_count"))
    )
    totals = (
        explode_reasons(dead_letter).groupBy("reason").agg(F.count("*").alias("total"))
    )
    return (
        top_per_group(
            value_counts,
            ["reason"],
            [F.desc("row_count"), "raw_value"],
            n,
            "value_rank",
        )
        .join(totals, "reason")
        .selectExpr(
            "reason",
            "value_rank",
            "raw_value",
            "row_count",
            "row_count / total AS share",
        )
    )


def export_for_repair(dead_letter: DataFrame, output_dir: str) -> DataFrame:
    """Write rejected rows to a new directory in the source CSV format, partitioned by load date, and return them."""
    spark = dead_letter.sparkSession
    df = with_source_fields(dead_letter).select(
        "load_date", "source_file", "failure_reasons", *SOURCE_COLUMNS
    )
    writer = (
        df.select("load_date", *SOURCE_COLUMNS)
        .hint("rebalance", "load_date")
        .write.partitionBy("load_date")
    )
    with paths.parallel_writes(spark):
        writer.options(
            **_SOURCE_CSV_OPTIONS,
            **paths.write_options(paths.qualify(spark, output_dir)),
        ).csv(output_dir)
    return df


def order_recovery(dead_letter: DataFrame, silver: DataFrame) -> DataFrame:
    """Classify each load date's rejected orders by when they first reached silver: before, same day, later or never."""
    rejected = (
        with_source_fields(dead_letter, ("order_id",))
        .filter("order_id <> ''")
        .groupBy("load_date", "order_id")
        .agg(F.count("*").alias("rejected_rows"))
    )
    accepted = silver.groupBy("order_id").agg(
        F.min("load_date").alias("accepted_load_date")
    )
    return rejected.join(accepted, "order_id", "left").selectExpr(
        "load_date",
        "order_id",
        "rejected_rows",
        "accepted_load_date",
        """CASE WHEN accepted_load_date < load_date THEN 'already_loaded'
                WHEN accepted_load_date = load_date THEN 'partly_loaded'
                WHEN accepted_load_date > load_date THEN 'recovered'
                ELSE 'lost' END AS outcome""",
        "if(accepted_load_date > load_date, datediff(accepted_load_date, load_date), NULL) AS days_to_recover",
    )
