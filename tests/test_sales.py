"""Edge-case tests for sales reports, checked against hand-calculated values."""

import math
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean, variance

import pytest

from ordermill.analytics import (
    categories,
    products,
    regions,
    spelling,
    stores,
    summaries,
)
from ordermill.marts import core
from tests.support import TODAY, december, make_silver_df, table, collect_sorted


def backdate_order_line(days: int, **overrides) -> dict:
    return {"order_date": TODAY - timedelta(days)} | overrides


def test_ties_break_by_name_in_code_point_order_or_share_rank(spark):
    names = ("b", "B", "é", "a")
    lines_df = make_silver_df(
        spark,
        [
            dict.fromkeys(("product_name", "store_name", "order_id"), name)
            for name in names
        ],
    )
    assert collect_sorted(
        products.get_top_products_by_revenue(lines_df, 2),
        "revenue_rank",
        "product_name",
    ) == [(1, "B"), (2, "a")]
    assert collect_sorted(
        categories.get_top_products_by_category(lines_df, 1),
        "product_name",
        "category_share",
    ) == [("B", 0.25)]
    assert collect_sorted(
        regions.get_top_products_by_state(lines_df, 1), "product_name", "regional_index"
    ) == [("B", 1)]
    assert collect_sorted(stores.get_daily_top_stores(lines_df, 1), "store_name") == [
        ("B",)
    ]
    top_and_bottom_df = stores.get_top_and_bottom_stores(core.dim_store(lines_df), 1)
    assert collect_sorted(top_and_bottom_df, "side", "store_name") == [
        ("best", "B"),
        ("worst", "B"),
    ]
    assert set(
        collect_sorted(
            products.compare_order_value_and_units(lines_df),
            "rpo_rank",
            "units_rank",
            "rank_gap",
        )
    ) == {(1, 1, 0)}


def test_division_by_zero_returns_null(spark):
    zero_revenue_df = make_silver_df(
        spark,
        [backdate_order_line(1, revenue="0"), backdate_order_line(8, revenue="0")],
    )
    assert collect_sorted(
        categories.get_top_products_by_category(zero_revenue_df), "category_share"
    ) == [(None,)]
    assert collect_sorted(
        regions.get_top_products_by_state(zero_revenue_df),
        "state_share",
        "regional_index",
    ) == [(None, None)]
    assert collect_sorted(
        summaries.compare_yesterday_to_last_week(
            core.daily_revenue(zero_revenue_df), TODAY
        ),
        "pct_change",
    ) == [(None,)]
    assert set(
        collect_sorted(
            summaries.format_monthly_revenue(zero_revenue_df),
            "revenue_text",
            "share_text",
        )
    ) == {("$0.00", None)}
    assert collect_sorted(
        summaries.summarise_last_month(zero_revenue_df, date(2026, 3, 31))
    ) == [(date(2026, 2, 1), 0, 0, 0, 0, None)]


def test_recent_window_ends_yesterday_and_stale_means_over_thirty_days(spark):
    lines_df = make_silver_df(
        spark,
        [
            backdate_order_line(days, product_name=str(days))
            for days in (0, 1, 28, 29, 30, 31)
        ],
    )
    assert collect_sorted(
        products.find_trending_products(lines_df, TODAY), "product_name", "unit_growth"
    ) == [("1", None), ("28", None)]
    assert collect_sorted(
        products.find_stale_products(core.dim_product(lines_df), TODAY), "product_name"
    ) == [("31",)]
    scores_df = products.promotion_priority(lines_df, TODAY).filter("level = 'product'")
    assert dict(collect_sorted(scores_df, "name", "score")) == {
        "1": 0.375,
        "28": 0.375,
        "29": 0,
        "30": 0,
        "31": 0,
    }


def test_uneven_price_tiers_assign_extra_products_to_cheaper_tiers(spark):
    category_sizes = (1, 2, 4, 5)
    lines = [
        {"category": str(size), "product_name": str(n), "revenue": n}
        for size in category_sizes
        for n in range(size)
    ]
    tiers = collect_sorted(
        categories.compare_price_tiers(make_silver_df(spark, lines)),
        "category",
        "tier",
        "products",
        "revenue",
    )
    assert [row[1:] for row in tiers] == [
        *[(1, 1, 0)],
        *[(1, 1, 0), (2, 1, 1)],
        *[(1, 2, 1), (2, 1, 2), (3, 1, 3)],
        *[(1, 2, 1), (2, 2, 5), (3, 1, 4)],
    ]


@pytest.mark.parametrize("level", ["50000", "5000000", "5e14"])
def test_t_statistic_is_numerically_stable_when_one_state_dominates(spark, level):
    small_revenues = [Decimal(f"10.0{n}") for n in range(5)]
    lines = [
        {"shipping_state": "NY", "revenue": revenue} for revenue in small_revenues
    ] + [{"revenue": level}] * 5
    t_stat = float(Decimal(level) - mean(small_revenues)) / math.sqrt(
        variance(small_revenues) / 5
    )
    outliers = collect_sorted(
        regions.find_regional_outliers(make_silver_df(spark, lines)),
        "shipping_state",
        "direction",
        "t_stat",
    )
    assert outliers == [
        ("CA", "over", pytest.approx(t_stat, 1e-9)),
        ("NY", "under", pytest.approx(-t_stat, 1e-9)),
    ]


def test_outliers_require_five_lines_per_sample_and_nonzero_variance(spark):
    def make_lines(product: str, **revenues_by_state: list) -> list[dict]:
        return [
            {"product_name": product, "shipping_state": s, "revenue": r}
            for s, revenues in revenues_by_state.items()
            for r in revenues
        ]

    constant_lines = make_lines(
        "Constant", CA=["9.1"] * 5, NY=["0.1"] * 3, TX=["0.1"] * 4
    )
    mixed_lines = make_lines("Mixed", CA=[9] * 5, NY=[1] * 3, TX=[2] * 3)
    outliers_df = regions.find_regional_outliers(
        make_silver_df(
            spark,
            constant_lines
            + mixed_lines
            + make_lines("Few", CA=[9] * 5, NY=[1, 2, 1, 2]),
        )
    )
    expected = ("Mixed", "CA", 6, 1.5, pytest.approx(7.5 / math.sqrt(0.3 / 6)))
    assert collect_sorted(
        outliers_df, "product_name", "shipping_state", "rest_n", "rest_mean", "t_stat"
    ) == [expected]


@pytest.mark.parametrize("revenue", ["1e16", "1e22", "9e28"])
def test_reports_handle_large_valid_amounts_without_overflow(spark, revenue):
    lines_df = make_silver_df(
        spark, [{"revenue": revenue, "unit_price": revenue, "quantity": 1}]
    )
    assert collect_sorted(
        categories.rank_by_order_value_and_units(lines_df), "aov"
    ) == [(Decimal(revenue),)]
    assert collect_sorted(summaries.summarise_last_month(lines_df, TODAY), "aov") == [
        (Decimal(revenue),)
    ]
    assert collect_sorted(summaries.format_monthly_revenue(lines_df), "share_text") == [
        ("100.0%",)
    ]
    assert collect_sorted(categories.rank_by_margin(lines_df), "margin") == [(0,)]


def test_margins_use_provided_costs_without_imputing_missing_ones(spark):
    overflow_line = {
        "product_name": "Yacht",
        "category": "Boats",
        "unit_price": "1e28",
        "quantity": 100,
    }
    lines_df = make_silver_df(
        spark,
        [{}, {"product_name": "Mug", "category": None, "revenue": "8"}, overflow_line],
    )
    columns = ("margin_rank", "category", "basis", "margin")
    expected_list_price_margins = [
        (1, "Kitchen", "list_price", 0),
        (2, None, "list_price", -2),
        (3, "Boats", "list_price", None),
    ]
    assert (
        collect_sorted(categories.rank_by_margin(lines_df), *columns)
        == expected_list_price_margins
    )
    costs = [("Kettle", 4), ("Kettle", 3), ("Mug", 1), ("Yacht", None)]
    cost_margins_df = categories.rank_by_margin(
        lines_df, table(spark, "product_name string, unit_cost int", costs)
    )
    assert collect_sorted(cost_margins_df, *columns) == [
        (1, None, "unit_cost", 6),
        (2, "Kitchen", "unit_cost", 2),
    ]


def test_monthly_velocity_reports_the_month_in_which_sales_stop(spark):
    sales = [(date(2026, 8, 31), "10"), (date(2026, 9, 1), "15"), (december(1), "99")]
    lines_df = make_silver_df(
        spark, [{"order_date": day, "revenue": revenue} for day, revenue in sales]
    )
    monthly_trends = collect_sorted(
        regions.compute_sales_velocity(lines_df, date(2026, 9, 1), TODAY, "month"),
        "month_start",
        "trend",
        "pct_change",
    )
    assert monthly_trends == [
        (date(2026, 9, 1), "up", 50),
        (date(2026, 10, 1), "down", -100),
    ]


def test_state_is_misspelled_only_if_most_lines_map_to_one_other_state(spark):
    addresses = (
        [("CA", "90001")] * 4
        + [("NY", "10001")] * 2
        + [("AC", "90002"), ("XX", "90003"), ("XX", "10002")]
    )
    lines_df = make_silver_df(
        spark,
        [
            {"shipping_state": state, "shipping_zip": zip_code}
            for state, zip_code in addresses
        ],
    )
    assert collect_sorted(spelling.find_misspelled_states(lines_df)) == [
        ("AC", "CA", 1, 10, 1)
    ]
