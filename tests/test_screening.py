"""Tests for data quality rules and routing to the silver and dead-letter tables. Invalid values are synthetic."""

import json
import random

import pytest

from ordermill.functions.dates import Period
from ordermill.quality.rules import (
    BLOCK,
    DUPLICATE_LINE,
    REVENUE_MISMATCH,
    SEEN_PREVIOUSLY,
    STANDARD_POLICY,
    Rule,
)
from ordermill.sources.table import Table

BOUNDARY_CASES = [
    ({}, [], []),
    ({"order_id": "  "}, [], []),
    ({"order_id": ""}, ["missing_order_id"], []),
    (
        {"order_id": None, "quantity": "0"},
        ["missing_order_id", "invalid_quantity"],
        [REVENUE_MISMATCH],
    ),
    ({"order_date": "2026-02-30"}, ["invalid_or_missing_order_date"], []),
    ({"order_date": "2026-12-3"}, [], []),
    ({"order_date": "2026-12-04"}, [], ["future_dated_order"]),
    ({"quantity": "2.0"}, ["invalid_quantity"], []),
    ({"unit_price": "0", "revenue": "0"}, [], []),
    (
        {"unit_price": "-5", "revenue": "-10"},
        ["invalid_unit_price", "invalid_revenue"],
        [],
    ),
    (
        {"store_name": "\u00a0", "product_name": None},
        ["missing_store_name", "missing_product_name"],
        [],
    ),
    ({"revenue": "10.01"}, [], []),
    ({"revenue": "10.010000001"}, [], [REVENUE_MISMATCH]),
    (
        {
            "quantity": "9000000000000",
            "unit_price": "1.000000001",
            "revenue": "9000000009000.01",
        },
        [],
        [],
    ),
    (
        {
            "quantity": "9000000000000",
            "unit_price": "1",
            "revenue": "9000000000000.010000001",
        },
        [],
        [REVENUE_MISMATCH],
    ),
    ({"quantity": "9" * 18, "unit_price": "9" * 29}, [], [REVENUE_MISMATCH]),
    ({"customer_email": " Buyer@Shop.Example "}, [], []),
    ({"customer_email": "buyer@shop"}, [], ["invalid_email_format"]),
    (
        {"customer_email": None, "shipping_state": None, "shipping_zip": None},
        [],
        ["invalid_email_format"],
    ),
    (
        {"shipping_state": "", "shipping_zip": ""},
        [],
        ["non_standard_state_code", "invalid_zip_format"],
    ),
    ({"shipping_zip": "12345-6789\n"}, [], []),
]


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="no_such_rule"):
        STANDARD_POLICY.regraded({"no_such_rule": BLOCK})


def screen_in_daily_batches(
    raw_lines: list[dict], history: list[dict]
) -> list[list[str]]:
    silver_keys = {(line["order_id"], line["load_date"]) for line in history}
    failure_reasons = {}
    for batch_date in sorted({line["load_date"] for line in raw_lines}):
        silver_keys = {
            (order_id, load_date)
            for order_id, load_date in silver_keys
            if load_date != batch_date
        }
        existing_order_ids = {order_id for order_id, _ in silver_keys}
        seen_keys = set()
        for i, line in enumerate(raw_lines):
            if line["load_date"] == batch_date:
                dedup_key = line["order_id"], line["product_name"]
                checks = {
                    "missing_order_id": not line["order_id"],
                    "invalid_quantity": line["quantity"] == "x",
                    DUPLICATE_LINE: dedup_key in seen_keys,
                    SEEN_PREVIOUSLY: line["order_id"] in existing_order_ids,
                }
                seen_keys.add(dedup_key)
                failure_reasons[i] = [code for code, failed in checks.items() if failed]
                if not failure_reasons[i]:
                    silver_keys.add((line["order_id"], batch_date))
    return [failure_reasons[i] for i in range(len(raw_lines))]
