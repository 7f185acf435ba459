"""Tests for incremental mart refreshes and the accuracy of approximate distinct counts."""

import random
from collections import defaultdict
from datetime import date

import pytest

from ordermill.jobs import refresh
from ordermill.marts import core, rollups
from ordermill.schemas import PERSONAL_COLUMNS, SOURCE_COLUMNS
from tests.support import (
    VALID_SOURCE_ROW,
    data_files,
    december,
    make_silver_df,
    collect_sorted,
)


def random_lines(rng: random.Random, count: int, load_day: int) -> list[dict]:
    return [
        {
            "order_id": f"order-{rng.randrange(count)}",
            "order_date": date(2026, rng.choice([10, 11]), rng.randint(1, 3)),
            "customer_id": rng.choice([None, "", f"C{rng.randrange(count)}"]),
            "product_name": rng.choice(["Kettle", "Mug", f"Only On {load_day}"]),
            "category": rng.choice([None, "", "Kitchen"]),
            "store_name": rng.choice(["Main", "main", f"Pop-up {load_day}"]),
            "revenue": rng.randrange(100),
            "load_date": december(load_day),
        }
        for _ in range(count)
    ]


def test_incremental_refresh_matches_rebuild_after_new_replayed_and_deleted_loads(
    spark, warehouse
):
    rng = random.Random(4)
    old_line = {"order_date": date(2025, 1, 1), "load_date": date(2025, 1, 2)}
    warehouse.silver.append(
        make_silver_df(
            spark, [old_line, *random_lines(rng, 40, 1), *random_lines(rng, 40, 2)]
        )
    )
    refresh.update_marts(warehouse, [december(1), december(2)])
    unaffected_files = data_files(
        f"{warehouse.daily_revenue.path}/order_date=2025-01-01"
    )

    changed_dates = [december(1), december(2), december(3)]
    warehouse.silver.replace_partitions(
        make_silver_df(spark, random_lines(rng, 5, 2) + random_lines(rng, 5, 3)),
        changed_dates,
    )
    expected = core.derive_marts(warehouse.silver.read())
    for _ in range(2):
        refresh.update_marts(warehouse, changed_dates)
        for name in ("daily_revenue", "dim_product", "dim_store"):
            assert collect_sorted(getattr(warehouse, name).read()) == collect_sorted(
                getattr(expected, name)
            )
    assert (
        unaffected_files
        and data_files(f"{warehouse.daily_revenue.path}/order_date=2025-01-01")
        == unaffected_files
    )


def test_order_view_reflects_new_rows_and_excludes_pii_columns(spark, warehouse):
    refresh.publish_order_view(warehouse)
    assert spark.table(refresh.ORDER_VIEW).count() == 0
    warehouse.silver.append(make_silver_df(spark, [{}, {}]))
    view_df = spark.table(refresh.ORDER_VIEW)
    assert view_df.count() == 2
    assert set(view_df.columns) == set(SOURCE_COLUMNS) - set(PERSONAL_COLUMNS)


def test_monthly_reach_approximates_exact_distinct_counts(spark):
    lines = [
        *random_lines(random.Random(5), 30_000, 1),
        {"order_date": date(2099, 1, 1), "customer_id": None},
    ]
    groups = defaultdict(list)
    for line in (VALID_SOURCE_ROW | line for line in lines):
        for store in (line["store_name"], None):
            groups[line["order_date"].replace(day=1), store].append(line)
    estimates = rollups.monthly_reach(
        rollups.daily_reach(make_silver_df(spark, lines))
    ).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group_lines = groups[row.month_start, row.store_name]
        assert (row.units, row.revenue) == (
            2 * len(group_lines),
            sum(float(line["revenue"]) for line in group_lines),
        )
        assert row.orders_estimate == pytest.approx(
            len({line["order_id"] for line in group_lines}), rel=0.03
        )
        assert row.customers_estimate == pytest.approx(
            len({line["customer_id"] for line in group_lines} - {None}), rel=0.03
        )
