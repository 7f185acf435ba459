"""Edge case tests for column expressions."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions import casts, dates, money, text
from tests.support import settings, table

CASES = {
    casts.to_date: {
        "2026-05-07": date(2026, 5, 7),
        "2026-5-7": date(2026, 5, 7),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2026-02-30",
                "2026",
                "2026-05-07 10:00",
                "05/07/2026",
                "0000-01-01",
                "",
                None,
            ]
        ),
    },
    casts.to_integer: {
        "+12": 12,
        "-007": -7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "2.0", "1e3", "٣", "0x10", "12\n", "", None]
        ),
    },
    casts.to_money: {
        "1.5e2": Decimal(150),
        ".5": Decimal("0.5"),
        "5.": Decimal(5),
        "0.0000000005": Decimal("0.000000001"),
        "-0.0000000005": Decimal("-0.000000001"),
        "0e99": Decimal(0),
        "1e-99999999": Decimal(0),
        "9" * 29: Decimal("9" * 29),
        **dict.fromkeys(["9" * 30, "1e99999999", "$5", "NaN", "1,000", ".", "", None]),
    },
    text.trim: {
        "\u00a0\t a  b\n\u3000": "a  b",
        " ": "",
        "\u200bx": "\u200bx",
        None: None,
    },
    text.title_case: {
        "USB-C chef's": "Usb-C Chef's",
        "Home & Kitchen": "Home & Kitchen",
        "Usb-c": "Usb-C",
        "4K  tv": "4k  Tv",
        "éCLAIR\u00a0pan_lid(xl)": "Éclair\u00a0Pan_Lid(Xl)",
        "a=b": "A=b",
        "": "",
        None: None,
    },
    text.fold_spelling: {" Tea \u00a0POT ": "tea pot", "\t": "", None: ""},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_parsing_and_normalization(spark, function):
    df = table(spark, "value string", [(value,) for value in CASES[function]])
    assert (
        dict(df.select("value", function(F.col("value"))).collect()) == CASES[function]
    )


def test_divide_half_up_avoids_double_rounding(spark):
    cases = {
        ("0.009999999", 2): 0,
        ("0.01", 2): Decimal("0.01"),
        ("10", 3): Decimal("3.33"),
        ("1", 0): None,
    }
    cases |= {
        ("-0.01", 2): Decimal("-0.01"),
        ("3" * 29 + ".014999999", 3): Decimal("1" * 29),
    }
    df = table(
        spark,
        "amount decimal(38,9), n bigint",
        [(Decimal(amount), n) for amount, n in cases],
    )
    assert [
        value
        for (value,) in df.select(money.divide_half_up("amount", "n", 2)).collect()
    ] == [*cases.values()]


def test_formats_currency_and_percentages(spark):
    amounts = [
        map(Decimal, pair)
        for pair in (("1234.495", "1234.495"), ("-3.1", "0"), ("1", "16"))
    ]
    df = table(spark, "part decimal(38,9), whole decimal(38,9)", amounts)
    formatted_rows = df.select(
        money.format_usd("part"), money.format_percent("part", "whole")
    ).collect()
    assert [tuple(row) for row in formatted_rows] == [
        ("$1,234.50", "100.0%"),
        ("-$3.10", None),
        ("$1.00", "6.3%"),
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2026, 12, 1, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    df = table(spark, "instant timestamp", [(timestamp,) for timestamp in timestamps])
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        days = df.select(dates.utc_date("instant")).collect()
    assert [day for (day,) in days] == [timestamp.date() for timestamp in timestamps]


def test_relative_period_boundaries():
    assert dates.Period.month_before(date(2026, 1, 31)) == dates.Period(
        date(2025, 12, 1), date(2025, 12, 31)
    )
    assert dates.Period.days_before(date(2026, 3, 1), 28) == dates.Period(
        date(2026, 2, 1), date(2026, 2, 28)
    )
