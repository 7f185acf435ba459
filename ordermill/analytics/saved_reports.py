"""Saved report definitions, with the keywords that select each report and the builder that applies its parameters.

The requested period and row limit are report parameters. They never filter out history that the report needs.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics import (
    bundles,
    categories,
    customers,
    products,
    regions,
    segments,
    summaries,
)
from ordermill.analytics.scope import (
    TOP_N,
    filter_lines,
    filter_with_customer,
    filter_with_state,
)
from ordermill.analytics.wording import UnclearQuestion
from ordermill.functions.dates import Period
from ordermill.marts import core
from ordermill.operators.ranking import SortOrder, top
from ordermill.sources import scratch
from ordermill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Defaults:
    """Defaults for omitted parameters: the reporting ``period`` and the start date for trend reports (``since``)."""

    today: date
    period: Period
    since: date

    @classmethod
    def on(cls, today: date) -> "Defaults":
        """Create defaults covering all orders through ``today``, with trends over the last 52 weeks."""
        return cls(today, Period(end=today), today - timedelta(weeks=52))


@dataclass
class ReportRequest:
    """Parameters parsed from a question. Also tracks the report's assumptions and its top-N candidate rows."""

    marts: core.Marts
    defaults: Defaults
    filters: dict[str, str]
    period: Period | None
    count: int | None
    assumed: list[str] = field(default_factory=list)
    top_n: int | None = None
    competing: DataFrame | None = None

    def lines(self, period: Period | None = None) -> DataFrame:
        """Return order lines matching the request's filters, optionally restricted to ``period``."""
        return filter_lines(self.marts.order_lines(period), **self.filters)

    def period_lines(self) -> DataFrame:
        """Return order lines for the requested period, falling back to the default period."""
        if self.period is None:
            self.assumed.append(f"orders of {self.defaults.period}")
        return self.lines(self.period or self.defaults.period)

    def recent_days(self) -> tuple[date, int]:
        """Return the requested period's exclusive end date and length in days, defaulting to today and four weeks."""
        if self.period is None:
            self.assumed.append(f"recent means the last {products.RECENT_DAYS} days")
            return self.defaults.today, products.RECENT_DAYS
        return (
            self.period.end + timedelta(1),
            (self.period.end - self.period.start).days + 1,
        )

    def list_length(self, candidates: DataFrame) -> int:
        """Return the requested or default top-N limit and record it along with ``candidates``.

        ``candidates`` has one row for each row the ranking would return without a limit.
        """
        if self.count is None:
            self.assumed.append(f"a list of {TOP_N}")
        self.top_n, self.competing = (
            TOP_N if self.count is None else self.count
        ), candidates
        return self.top_n

    def cut_if_asked(self, df: DataFrame, order_by: SortOrder) -> DataFrame:
        """Return the top rows if the request specifies a limit, otherwise all rows."""
        return (
            df
            if self.count is None
            else top(df, order_by, self.list_length(df), "answer_rank")
        )


def _build_top_per_category_report(asked: ReportRequest) -> DataFrame:
    lines = asked.period_lines()
    return categories.get_top_products_by_category(
        lines, asked.list_length(lines.select("category", "product_name").distinct())
    )


def _build_top_per_state_report(asked: ReportRequest) -> DataFrame:
    lines = filter_with_state(asked.period_lines())
    return regions.get_top_products_by_state(
        lines,
        asked.list_length(lines.select("shipping_state", "product_name").distinct()),
    )


def _build_top_products_report(asked: ReportRequest) -> DataFrame:
    lines = asked.period_lines()
    return products.get_top_products_by_revenue(
        lines, asked.list_length(lines.select("product_name").distinct())
    )


def _build_bulk_buyers_report(asked: ReportRequest) -> DataFrame:
    lines = asked.period_lines()
    customer_ids = filter_with_customer(lines).select("customer_id").distinct()
    return customers.find_bulk_buyers(
        lines, asked.list_length(customer_ids.union(customer_ids))
    )


def _build_velocity_report(asked: ReportRequest, grain: str) -> DataFrame:
    period = asked.period or Period(
        asked.defaults.since, asked.defaults.today - timedelta(1)
    )
    if asked.period is None:
        asked.assumed.append(f"the {grain}s of {period}")
    return regions.compute_sales_velocity(
        asked.lines(), period.start, period.end + timedelta(1), grain
    )


def _build_product_by_state_report(asked: ReportRequest) -> DataFrame:
    if "product_name" not in asked.filters:
        raise UnclearQuestion(
            "Which product do you mean? Please put its name in quotes."
        )
    period = asked.period or Period(
        asked.defaults.since.replace(day=1),
        Period.month_before(asked.defaults.today).end,
    )
    if asked.period is None:
        asked.assumed.append(f"the months of {period}")
    return regions.get_monthly_product_revenue_by_state(
        asked.lines(period), asked.filters["product_name"], period
    )


def _build_segments_report(asked: ReportRequest) -> DataFrame:
    lines = asked.lines(asked.period)
    asked.assumed.append(f"{segments.NUM_SEGMENTS} segments by spend per category")
    return segments.segment_by_taste(
        lines,
        Warehouse(lines.sparkSession, scratch.new_path(lines.sparkSession, "segments")),
    )


def _build_trending_report(asked: ReportRequest) -> DataFrame:
    trending_products = products.find_trending_products(
        asked.lines(), *asked.recent_days()
    )
    return asked.cut_if_asked(
        trending_products, [F.expr("prior_units - recent_units"), "product_name"]
    )


def _build_stale_products_report(asked: ReportRequest) -> DataFrame:
    today = asked.defaults.today
    if asked.period is None:
        asked.assumed.append(
            f"recently means in the last {products.STALE_AFTER_DAYS} days"
        )
    elif asked.period.end < today - timedelta(1):
        raise UnclearQuestion(
            f"Do you mean in the last {(today - asked.period.start).days} days?"
        )
    days = (
        (today - asked.period.start).days if asked.period else products.STALE_AFTER_DAYS
    )
    dim_product = (
        core.dim_product(asked.lines()) if asked.filters else asked.marts.dim_product
    )
    return asked.cut_if_asked(
        products.find_stale_products(dim_product, today, days),
        [F.desc("days_since"), "product_name"],
    )


def _build_day_vs_last_week_report(asked: ReportRequest) -> DataFrame:
    if asked.period:
        raise UnclearQuestion(f"Shall I compare yesterday, or {asked.period}?")
    fact_covers_filters = asked.filters.keys() <= set(core.FACT_KEY)
    daily_revenue = (
        filter_lines(asked.marts.daily_revenue, **asked.filters)
        if fact_covers_filters
        else core.daily_revenue(asked.lines())
    )
    return summaries.compare_yesterday_to_last_week(daily_revenue, asked.defaults.today)


def _build_margins_report(asked: ReportRequest) -> DataFrame:
    if asked.marts.unit_costs is None:
        asked.assumed.append(
            "no costs are stored, so this is the margin on list prices and not profit"
        )
    ranked = categories.rank_by_margin(asked.period_lines(), asked.marts.unit_costs)
    return asked.cut_if_asked(ranked, ["margin_rank", "category"])


class Report(NamedTuple):
    """A saved report, selected when a question matches every pattern in ``cues``.

    ``about`` is a space-separated list of the only dimension columns the question may mention.
    """

    name: str
    cues: tuple[str, ...]
    about: str
    build: Callable[[ReportRequest], DataFrame]


_TOP_PATTERN = "top|best|highest"
_REGION_PATTERN = r"regions?|regional|(?:shipping )?states?"
_GROUP_BY_PATTERN = "(?:across|by|per|each|within)"
_BUNDLE_PATTERN = r"bundl\w+|(?:bought|ordered) together"
_MONTHLY_PATTERN = "(?<!week or )month-over-month|monthly"

# Order matters: the first matching report is used.
REPORTS = (
    Report(
        "day_vs_last_week",
        ("yesterday (?:to|with|against) last week",),
        "category",
        _build_day_vs_last_week_report,
    ),
    Report(
        "stale_products",
        ("(?:haven't|have not|not) sold|stale",),
        "product_name",
        _build_stale_products_report,
    ),
    Report("trending_products", ("trending",), "product_name", _build_trending_report),
    Report("category_margin", ("margins?",), "category", _build_margins_report),
    Report(
        "promotion_priority",
        (r"prioriti[sz]ed?|should", r"promot\w+"),
        "product_name category",
        lambda asked: products.promotion_priority(asked.lines(), *asked.recent_days()),
    ),
    Report(
        "category_aov_units",
        ("average order value|aov", "categor(?:y|ies)"),
        "category",
        lambda asked: categories.rank_by_order_value_and_units(asked.period_lines()),
    ),
    Report(
        "revenue_per_order_vs_units",
        ("revenue per order", "products?"),
        "product_name",
        lambda asked: products.compare_order_value_and_units(asked.period_lines()),
    ),
    Report(
        "state_product_outliers",
        (r"(?:under|over)-?perform\w*|outliers", _REGION_PATTERN, "products?"),
        "product_name shipping_state",
        lambda asked: regions.find_regional_outliers(asked.period_lines()),
    ),
    Report(
        "price_tier_volume",
        ("low-priced|premium|price tiers?",),
        "category product_name",
        lambda asked: categories.compare_price_tiers(asked.period_lines()),
    ),
    Report(
        "product_bundles",
        (_BUNDLE_PATTERN, _REGION_PATTERN),
        "product_name shipping_state",
        lambda asked: bundles.find_product_pairs_by_state(asked.lines(asked.period)),
    ),
    Report(
        "frequent_product_sets",
        (_BUNDLE_PATTERN,),
        "product_name",
        lambda asked: bundles.find_frequent_itemsets(asked.lines(asked.period)),
    ),
    Report(
        "sales_velocity_monthly",
        ("velocity", _MONTHLY_PATTERN),
        "product_name shipping_state",
        lambda asked: _build_velocity_report(asked, "month"),
    ),
    Report(
        "sales_velocity",
        ("velocity",),
        "product_name shipping_state",
        lambda asked: _build_velocity_report(asked, "week"),
    ),
    Report(
        "product_state_mom",
        (_MONTHLY_PATTERN, _REGION_PATTERN),
        "product_name shipping_state",
        _build_product_by_state_report,
    ),
    Report(
        "bulk_customers",
        ("bulk",),
        "customer_id product_name",
        _build_bulk_buyers_report,
    ),
    Report(
        "customer_segments",
        ("clusters?|segments?", "customers?"),
        "customer_id product_name",
        _build_segments_report,
    ),
    Report(
        "top_products_by_revenue",
        (_TOP_PATTERN, "products", "including category"),
        "product_name",
        _build_top_products_report,
    ),
    Report(
        "top_products_per_category",
        (_TOP_PATTERN, "products", f"{_GROUP_BY_PATTERN} categor(?:y|ies)"),
        "product_name",
        _build_top_per_category_report,
    ),
    Report(
        "top_products_by_state",
        (_TOP_PATTERN, "products", f"{_GROUP_BY_PATTERN} (?:{_REGION_PATTERN})"),
        "product_name",
        _build_top_per_state_report,
    ),
    Report(
        "fct_orders",
        ("all orders|what did +(?:order|buy)",),
        "",
        lambda asked: asked.lines(asked.period),
    ),
)
