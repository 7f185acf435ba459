"""Answer natural-language sales questions from the data marts.

Keywords route a question to a saved report. Other questions resolve to a total, breakdown or ranking of one measure.
Unsupported conditions raise a clarification request rather than being guessed at. Only rankings are truncated, and
every answer reports its assumptions and how many rows it omitted.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.saved_reports import REPORTS, Defaults, Report, ReportRequest
from ordermill.analytics.scope import filter_lines
from ordermill.analytics.wording import (
    DIMENSION_PATTERNS,
    UnclearQuestion,
    ParsedQuestion,
)
from ordermill.functions.money import format_usd
from ordermill.marts import core
from ordermill.operators.ranking import with_row_numbers, top
from ordermill.schemas import MONEY
from ordermill.sources.scratch import materialize

# Keyword patterns for each measure, and the source column for each distinct-count measure.
_COUNT_PREFIX_PATTERN = (
    "(?:how many|number of|most|fewest|unique) (?:different |unique )?"
)
MEASURE_PATTERNS = {
    "orders": r"orders",
    "units": r"units|quantity|volume",
    "revenue": r"revenue|sales|spend|spent",
    "unique_customers": f"{_COUNT_PREFIX_PATTERN}customers",
    "products": f"{_COUNT_PREFIX_PATTERN}products",
    "stores": f"{_COUNT_PREFIX_PATTERN}stores",
    "categories": f"{_COUNT_PREFIX_PATTERN}categories",
    "states": f"{_COUNT_PREFIX_PATTERN}(?:shipping )?states",
}
DISTINCT_COUNT_COLUMNS = {
    "orders": "order_id",
    "unique_customers": "customer_id",
    "products": "product_name",
    "stores": "store_name",
    "categories": "category",
    "states": "shipping_state",
}
TOP_RANK_PATTERN = "top|best|highest|greatest|most"
BOTTOM_RANK_PATTERN = "worst|bottom|lowest|least|fewest|underperforming"
# Stop words ignored in measure queries, and conditions that would change the meaning of any saved report.
STOP_WORDS = frozenset(
    "a are between by did do each for from had has have how in is lifetime many me much number of our over per s sell "
    "selling show sold the there total was we were what which who".split()
)
CONDITION_PATTERN = (
    r"""\w*\d\w*|["'][^"']+["']|(?:this|last|next|past) \w+|year|quarter|today|since|before|after|until|except|"""
    "excluding|without|only|not|january|february|march|april|june|july|august|september|october|november|december|"
    r"worst|bottom|lowest|least|fewest|(?:in|at|for) (?!(?:the|each|revenue|sales|targeted)\b)\w+"
)


@dataclass(frozen=True)
class Answer:
    """A report's name, result rows and assumptions. The remaining fields are set only for top-N results."""

    report: str
    rows: DataFrame
    assumed: tuple[str, ...]
    top_n: int | None = None
    top_n_assumed: bool | None = None
    rows_left_out: int | None = None


def answer_question(text: str, marts: core.Marts, defaults: Defaults) -> Answer:
    """Answer a question such as ``Top 3 products in state "CA" by units last month``.

    Raises ``UnclearQuestion`` if the question needs clarification.
    """
    question = ParsedQuestion(text)
    report = next(
        (report for report in REPORTS if all(map(question.find, report.cues))), None
    )
    limit = question.take_count()
    for pattern in report.cues if report else ():
        question.take(pattern)
    request = ReportRequest(
        marts, defaults, question.filters, question.take_period(defaults.today), limit
    )
    report_name, result_df = (
        _answer_from_report(report, question, request)
        if report
        else _answer_from_measure(question, request)
    )
    if request.top_n is None:
        if limit is not None:
            raise UnclearQuestion(
                f"Which {limit} do you mean? This answer is no ranking."
            )
        return Answer(report_name, result_df, tuple(request.assumed))
    result_df = materialize(result_df)
    return Answer(
        report_name,
        result_df,
        tuple(request.assumed),
        request.top_n,
        limit is None,
        request.competing.count() - result_df.count(),
    )


def _answer_from_report(
    report: Report, question: ParsedQuestion, request: ReportRequest
) -> tuple[str, DataFrame]:
    unsupported_patterns = [
        pattern
        for column, pattern in DIMENSION_PATTERNS.items()
        if column not in report.about.split()
    ]
    if unsupported_match := question.find(
        "|".join(
            [
                CONDITION_PATTERN,
                "by (?:units|quantity|volume|orders)",
                *unsupported_patterns,
            ]
        )
    ):
        raise UnclearQuestion(
            f"Shall I show {report.name} without regard to '{unsupported_match[0]}'?"
        )
    return report.name, report.build(request)


def _answer_from_measure(
    question: ParsedQuestion, request: ReportRequest
) -> tuple[str, DataFrame]:
    """Return the answer type (total, breakdown or ranking) and result for a single-measure question.

    The columns are ``answer_rank``, ``subject``, ``measure``, ``value``, ``value_text`` and the source ``mart``.
    """
    bottom_match = question.find(BOTTOM_RANK_PATTERN)
    top_match = question.find(TOP_RANK_PATTERN)
    measure = next(
        (name for name, pattern in MEASURE_PATTERNS.items() if question.take(pattern)),
        None,
    )
    dimension = next(
        (
            name
            for name, pattern in DIMENSION_PATTERNS.items()
            if question.take(pattern)
        ),
        None,
    )
    known_words = STOP_WORDS | {
        *TOP_RANK_PATTERN.split("|"),
        *BOTTOM_RANK_PATTERN.split("|"),
    }
    if unknown_words := [
        word
        for word in re.findall(r"\w+", question.rest.lower())
        if word not in known_words
    ]:
        raise UnclearQuestion(
            f"What do you mean by '{' '.join(unknown_words)}'? I can total or rank revenue, units, orders or customers."
        )
    if not measure and (
        question.find("how many|number of")
        or not (dimension or request.period or request.filters)
    ):
        raise UnclearQuestion(
            "Do you mean revenue, units, orders, customers, products or stores?"
        )
    if (bottom_match or top_match) and not dimension:
        raise UnclearQuestion(
            "Shall I rank products, stores, categories, states, customers or days?"
        )
    if not measure:
        measure = "revenue"
        request.assumed.append("measured by revenue")
    mart, measure_df = _aggregate_measure(
        measure, [dimension] if dimension else [], request
    )
    subject = F.col(dimension).cast("string") if dimension else F.lit("total")
    measure_df = measure_df.select(
        subject.alias("subject"), F.col("value").cast(MONEY).alias("value")
    )
    order_by = [F.asc("value") if bottom_match else F.desc("value"), "subject"]
    if bottom_match or top_match:
        answer_type = "ranking"
        ranked = top(
            measure_df, order_by, request.list_length(measure_df), "answer_rank"
        )
    elif dimension:
        answer_type = "breakdown"
        ranked = with_row_numbers(measure_df, [], order_by, "answer_rank", "subjects")
    else:
        answer_type = "total"
        ranked = measure_df.withColumn("answer_rank", F.lit(1))
    value_text = (
        format_usd("value") if measure == "revenue" else F.format_number("value", 0)
    )
    return answer_type, ranked.select(
        F.col("answer_rank").cast("bigint").alias("answer_rank"),
        "subject",
        F.lit(measure).alias("measure"),
        "value",
        value_text.alias("value_text"),
        F.lit(mart).alias("mart"),
    )


def _aggregate_measure(
    measure: str, keys: list[str], request: ReportRequest
) -> tuple[str, DataFrame]:
    """Return the name of the smallest mart that gives an exact result, and the ``value`` per key from that mart.

    Distinct counts are non-additive, so they cannot be rolled up from pre-aggregated counts.
    """
    marts = request.marts
    distinct_col = DISTINCT_COUNT_COLUMNS.get(measure)
    if request.period is None and not request.filters:
        dimension_measures = {
            ("product_name", "revenue"): ("dim_product", "total_revenue"),
            ("product_name", "units"): ("dim_product", "total_units_sold"),
            ("products",): ("dim_product", "count(*)"),
            ("store_name", "revenue"): ("dim_store", "total_revenue"),
            ("store_name", "orders"): ("dim_store", "total_orders"),
            ("stores",): ("dim_store", "count(*)"),
        }
        if (*keys, measure) in dimension_measures:
            mart, value_expr = dimension_measures[*keys, measure]
            return mart, getattr(marts, mart).selectExpr(
                *keys, f"{value_expr} AS value"
            )
    value_expr = F.expr(
        f"count(DISTINCT {distinct_col}) AS value"
        if distinct_col
        else f"coalesce(sum({measure}), 0) AS value"
    )
    if {*keys, *request.filters, distinct_col} <= {*core.FACT_KEY, None}:
        daily_revenue = filter_lines(
            marts.daily_revenue, request.period, **request.filters
        )
        return "fct_daily_revenue", daily_revenue.groupBy(*keys).agg(value_expr)
    return "fct_orders", request.lines(request.period).withColumnRenamed(
        "quantity", "units"
    ).groupBy(*keys).agg(value_expr)
