"""Tests for natural-language questions, checked against hand-calculated results."""

import json
from datetime import date
from decimal import Decimal

import pytest

from ordermill.analytics.questions import answer_question
from ordermill.analytics.saved_reports import Defaults
from ordermill.analytics.wording import UnclearQuestion, ParsedQuestion
from ordermill.functions.dates import Period
from ordermill.jobs.answers import AnswerStore
from ordermill.marts import core
from ordermill.plans import questions, statements
from tests.support import (
    TODAY,
    connect_duckdb,
    december,
    make_silver_df,
    snapshot_folder,
    collect_sorted,
)

NOVEMBER = Period(date(2026, 11, 1), date(2026, 11, 30))
RANKED_COLUMNS = ("answer_rank", "subject", "value_text", "mart")
BRANCH_ROWS = [(f"S{n}", f"${n}.00") for n in range(1, 6)]


@pytest.fixture(scope="module")
def marts(spark) -> core.Marts:
    """Build marts with seven stores and four products.

    Fan last sold 31 days ago and Lamp exactly 30 days ago; Mug first sold in January.
    """
    mug_line = {"product_name": "Mug", "category": None, "revenue": "8"}
    large_order = {
        "order_id": "B",
        "store_name": "Mall",
        "order_date": december(2),
        "quantity": 300,
        "revenue": "1500",
    }
    earlier_sales = [
        ("Fan", 11, 2),
        ("Lamp", 11, 3),
        ("Mug", 1, 5),
        ("Mug", 11, 24),
        ("Kettle", 11, 25),
    ]
    branch_lines = [
        {
            "order_id": f"O{n}",
            "customer_id": "C2",
            "store_name": f"S{n}",
            "product_name": name,
            "quantity": n,
        }
        | {"order_date": date(2026, month, day), "unit_price": "1", "revenue": n}
        for n, (name, month, day) in enumerate(earlier_sales, 1)
    ]
    return core.derive_marts(
        make_silver_df(
            spark,
            [{}, {}, mug_line, large_order | {"customer_id": None}, *branch_lines],
        )
    )


def build_ranked_rows(mart: str, *rows: tuple) -> list[tuple]:
    return [(rank, *row, mart) for rank, row in enumerate(rows, 1)]


@pytest.mark.parametrize(
    ("text", "period"),
    [
        ("last month", NOVEMBER),
        ("over 2026-11-01 to 2026-11-30", NOVEMBER),
        ("for 2026-11-01–2026-11-30?", NOVEMBER),
        ("LAST \t week", Period(date(2026, 11, 23), date(2026, 11, 29))),
        ("in the last 2 days", Period(december(1), december(2))),
        ('in store "yesterday"', None),
    ],
)
def test_parses_period_from_question(text, period):
    assert ParsedQuestion(text).take_period(TODAY) == period


@pytest.mark.parametrize(
    "text",
    [
        "",
        "Store performance?",
        "Show customer emails",
        "Trending stores",
        "on 2026-02-30",
        "How many days?",
        "Revenue by store and category",
        "Which products were trending this year?",
        "Which products are trending in Kitchen?",
        "Top products by state by units",
        "Top 3 price tiers",
        "Show me all orders from store X on date Y",
    ],
)
def test_unclear_question_raises(marts, text):
    with pytest.raises(UnclearQuestion):
        answer_question(text, marts, Defaults.on(TODAY))


@pytest.mark.parametrize(
    ("text", "expected", "left_out"),
    [
        (
            "Which store had the highest revenue yesterday?",
            build_ranked_rows("fct_daily_revenue", ("Mall", "$1,500.00")),
            0,
        ),
        (
            "What are the top 10 best-selling products by revenue?",
            build_ranked_rows(
                "dim_product",
                ("Kettle", "$1,525.00"),
                ("Mug", "$15.00"),
                ("Lamp", "$2.00"),
                ("Fan", "$1.00"),
            ),
            0,
        ),
        (
            "Which stores are underperforming?",
            build_ranked_rows("dim_store", *BRANCH_ROWS),
            2,
        ),
        (
            "What's the total lifetime revenue by store?",
            build_ranked_rows(
                "dim_store",
                ("Mall", "$1,500.00"),
                ("Main", "$28.00"),
                *reversed(BRANCH_ROWS),
            ),
            None,
        ),
        (
            "worst 1 products by units",
            build_ranked_rows("dim_product", ("Fan", "1")),
            3,
        ),
        (
            "How many stores do we have?",
            build_ranked_rows("dim_store", ("total", "7")),
            None,
        ),
        (
            "How many stores did we have last month?",
            build_ranked_rows("fct_daily_revenue", ("total", "5")),
            None,
        ),
        (
            "Top categories by units last month",
            build_ranked_rows("fct_daily_revenue", ("Kitchen", "16"), (None, "2")),
            0,
        ),
        (
            "How many orders last month?",
            build_ranked_rows("fct_orders", ("total", "5")),
            None,
        ),
        (
            "How many customers did we have last month?",
            build_ranked_rows("fct_orders", ("total", "2")),
            None,
        ),
        ('Top products in store "x\' OR 1=1"', [], 0),
        (
            'Revenue of store "Top 3 trending"',
            build_ranked_rows("fct_daily_revenue", ("total", "$0.00")),
            None,
        ),
    ],
)
def test_answers_use_smallest_exact_mart_and_limit_only_rankings(
    marts, text, expected, left_out
):
    answer = answer_question(text, marts, Defaults.on(TODAY))
    assert (collect_sorted(answer.rows, *RANKED_COLUMNS), answer.rows_left_out) == (
        expected,
        left_out,
    )


def test_answer_reports_assumptions(marts):
    assert answer_question("Best stores", marts, Defaults.on(TODAY)).assumed == (
        "measured by revenue",
        "a list of 5",
    )
    assert (
        answer_question("Best 2 stores by orders", marts, Defaults.on(TODAY)).assumed
        == ()
    )


@pytest.mark.parametrize(
    ("text", "columns", "expected"),
    [
        (
            "Compare yesterday to last week, by category",
            "category revenue_change",
            [("Kitchen", 1495)],
        ),
        (
            "Which category has the best margin?",
            "margin_rank category margin",
            [(1, "Kitchen", 0), (2, None, -2)],
        ),
        (
            "Which products are trending (recently increasing)?",
            "recent_units",
            [(6,), (309,)],
        ),
        (
            "Which products were trending last week?",
            "recent_units is_new",
            [(4, False), (5, True)],
        ),
        ("Top 1 trending products", "product_name", [("Kettle",)]),
        (
            "Which products haven't sold recently?",
            "product_name days_since",
            [("Fan", 31)],
        ),
        (
            "Which products haven’t sold in the last 30 days?",
            "product_name",
            [("Fan",)],
        ),
        (
            "Which products have not sold in the last 29 days?",
            "product_name",
            [("Fan",), ("Lamp",)],
        ),
        ("Show me all orders from store Mall on date 2026-12-02", "order_id", [("B",)]),
        (
            "What did customer C1 order?",
            "product_name",
            [("Kettle",), ("Kettle",), ("Mug",)],
        ),
        (
            "Top 1 products between 2026-11-01 and 2026-11-30, including category and total orders",
            "product_name category total_revenue total_orders",
            [("Kettle", "Kitchen", 25, 2)],
        ),
        (
            "States of product 'Mug' month-over-month, 2026-10-01 to 2026-11-30",
            "revenue",
            [(0,), (Decimal(12),)],
        ),
    ],
)
def test_reports_take_period_and_count_as_parameters(marts, text, columns, expected):
    assert (
        collect_sorted(
            answer_question(text, marts, Defaults.on(TODAY)).rows, *columns.split()
        )
        == expected
    )


def test_unclear_question_does_not_abort_batch(spark, marts, tmp_path):
    answer_store = AnswerStore(spark, str(tmp_path))
    answer_store.answer_all(
        ["Any news?", "  HOW many\tSTORES? ", "What did customer C9 order?"],
        marts,
        Defaults.on(TODAY),
    )
    unclear_result, count_result, empty_result = (
        answer_store.transcript().orderBy("question_no").collect()
    )
    assert "any news" in unclear_result.asked_back and unclear_result.report is None
    assert (count_result.answer_rows, json.loads(count_result.answer)["value"]) == (
        1,
        7,
    )
    assert (empty_result.report, empty_result.answer_rows, empty_result.answer) == (
        "fct_orders",
        0,
        None,
    )


def test_catalogue_questions_route_to_expected_reports(spark):
    folder = snapshot_folder("sf0.001")
    connection = connect_duckdb(folder)

    def count_rows(query: str) -> int:
        return connection.sql(f"SELECT count(*) FROM ({query})").fetchall()[0][0]

    def build_top_n_summary(key: str, condition: str, n: int) -> tuple:
        pairs = f"FROM orders_silver WHERE order_date BETWEEN '2026-01-01' AND '2026-06-30' AND {condition}"
        pairs = f"SELECT DISTINCT {key}, product_name {pairs}"
        top_n_count = count_rows(
            f"FROM ({pairs}) QUALIFY row_number() OVER (PARTITION BY {key}) <= {n}"
        )
        return top_n_count, n, n == 5, count_rows(pairs) - top_n_count

    def build_full_report_summary(name: str) -> tuple:
        return name, count_rows(statements.build_statement(name)), None, None, None

    customer_count = count_rows(
        f"SELECT DISTINCT customer_id FROM ({statements.build_statement('period_lines')}) WHERE customer_id <> ''"
    )
    paying_customers_sql = "FROM orders_silver WHERE customer_id <> '' AND category <> '' GROUP BY ALL HAVING sum(revenue) > 0"
    assert [
        row[1:]
        for row in collect_sorted(questions.answer_question_catalogue(spark, folder))
    ] == [
        ("top_products_per_category", *build_top_n_summary("category", "true", 3)),
        build_full_report_summary("category_aov_units"),
        build_full_report_summary("revenue_per_order_vs_units"),
        (
            "top_products_by_state",
            *build_top_n_summary("shipping_state", "shipping_state <> ''", 5),
        ),
        build_full_report_summary("state_product_outliers"),
        build_full_report_summary("sales_velocity"),
        ("bulk_customers", 10, 5, True, 2 * customer_count - 10),
        (
            "customer_segments",
            count_rows(f"SELECT customer_id {paying_customers_sql}"),
            None,
            None,
            None,
        ),
        build_full_report_summary("promotion_priority"),
        build_full_report_summary("price_tier_volume"),
        build_full_report_summary("product_bundles"),
    ]
