"""Plans that answer natural-language questions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics.saved_reports import Defaults
from ordermill.functions.dates import Period
from ordermill.jobs.answers import AnswerStore
from ordermill.plans.snapshot import (
    FIRST_FULL_WEEK,
    REPORTING_DAY,
    REPORTING_PERIOD,
    Snapshot,
)
from ordermill.sources import scratch

EVERYDAY_QUESTIONS = (
    "Which store had the highest revenue yesterday?",
    "What are the top 10 best-selling products by revenue?",
    "Which stores are underperforming?",
    "How many stores do we have?",
    "How many customers did we have last month?",
    "Revenue by store",
    'Top 3 categories by units in state "CA" last month',
    "Which products haven't sold in the last 30 days?",
    "How is our performance?",
)

# The standard catalogue of analysis questions, verbatim as analysts ask them.
CATALOGUE = (
    "Which products generated the highest total revenue over {start_date} to {end_date}? "
    "Compare across categories and show top {n}.",
    "Which categories have the highest average order value (AOV) and which have the highest total quantity sold in "
    "the period?",
    "Which products have the highest revenue per order versus highest quantity sold? "
    "What does that imply about pricing and demand?",
    "What are the top-selling products by shipping state for {start_date}–{end_date}? "
    "Highlight regional buying patterns.",
    "Are there any states where specific products consistently underperform or overperform in revenue? "
    "Show statistical significance if possible.",
    "Which products are increasing or decreasing in sales velocity by region (week-over-week or month-over-month)?",
    "Which customers place the largest bulk orders? "
    "List top customers by total quantity and total spend; show most-frequently purchased products for each.",
    "Can you identify clusters of customers (by region or behavior) that buy similar product sets suitable for "
    "targeted promotions?",
    "Which products or categories should be prioritized for promotions based on recent sales velocity and revenue "
    "contribution?",
    "Are there categories where low-priced products drive high volume but lower profitability compared to premium "
    "items? Recommend focus areas.",
    "Can you identify product bundling opportunities (products frequently ordered together), preferably by region?",
)


def _answer_questions(
    spark: SparkSession, folder: str, asked: Sequence[str], today: date, period: Period
) -> AnswerStore:
    answer_store = AnswerStore(spark, scratch.new_path(spark, "answers"))
    answer_store.answer_all(
        asked, Snapshot(spark, folder).marts, Defaults(today, period, FIRST_FULL_WEEK)
    )
    return answer_store


def answer_business_question(
    spark: SparkSession,
    folder: str,
    asked: Sequence[str] = EVERYDAY_QUESTIONS,
    today: date = REPORTING_DAY,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return all answer rows and assumptions for each natural-language question, or a clarifying question."""
    return _answer_questions(spark, folder, asked, today, period).transcript()


def answer_question_catalogue(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2026, 1, 1),
    end_date: date = date(2026, 6, 30),
    n: int = 3,
    today: date = REPORTING_DAY,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Parse and answer every catalogue question, and report each answer's size and what a top-N limit excluded."""
    questions = [
        template.format(start_date=start_date, end_date=end_date, n=n)
        for template in CATALOGUE
    ]
    return (
        _answer_questions(spark, folder, questions, today, period)
        .questions.read()
        .drop("question", "assumed", "asked_back")
    )
