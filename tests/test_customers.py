"""Tests for customer similarity against brute-force results, and for segmentation quality."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest

from ordermill.analytics import customers, segments
from ordermill.operators import joins, large_sets, set_similarity
from tests.brute_force import best_k_means_cost, distances, component_labels
from tests.support import (
    TODAY,
    settings,
    shuffled_columns,
    make_silver_df,
    table,
    collect_sorted,
)


@pytest.fixture(scope="module")
def product_sets() -> dict[tuple[str, str], set[int]]:
    """Generate clusters of product sets of varying sizes, plus large groups of duplicates and near-duplicates."""
    rng = random.Random(12)
    sets = [{1, 2}] * 30 + [{1, 2, 1000 + n} for n in range(30)]
    for common_items, max_extras in ((range(2000, 2008), 2), (range(3000, 3005), 5)):
        sets += [
            {*common_items, *rng.sample(range(4000, 4040), rng.randint(1, max_extras))}
            for _ in range(60)
        ]
    for size in (1, 2, 3, 4, 5, 6, 7, 9, 12, 14, 20, 26, 40, 70, 120, 140, 200):
        catalogue = range(max(12, 3 * size))
        base_items = rng.sample(catalogue, size)
        for _ in range(9):
            sampled_items = rng.sample(base_items, rng.randint((size + 1) // 2, size))
            sets.append(
                {*sampled_items, *rng.sample(catalogue, rng.randint(0, 1 + size // 5))}
            )
    rng.shuffle(sets)
    return {
        (state, f"C{n}"): items
        for n, items in enumerate(sets)
        for state in ("CA", "n.y.")[: rng.randint(1, 2)]
    }


@pytest.fixture(scope="module")
def purchases(spark, product_sets):
    rows = [
        (*customer, f"P{item}")
        for customer, items in product_sets.items()
        for item in items
    ]
    missing_key_rows = [
        (*customer, item)
        for customer in (("CA", None), ("CA", ""), (None, "C1"), ("", "C2"))
        for item in ("P1", "P2")
    ]
    return table(
        spark,
        "shipping_state string, customer_id string, product_name string",
        rows + rows[:50] + missing_key_rows,
    )


@pytest.fixture(scope="module")
def alike(product_sets) -> dict[tuple[str, str], dict[str, tuple[int, float]]]:
    matches = defaultdict(dict)
    for (customer, items), ((state, other), other_items) in permutations(
        product_sets.items(), 2
    ):
        overlap = len(items & other_items)
        union_size = len(items | other_items)
        if customer[0] == state and overlap >= 2 and 2 * overlap >= union_size:
            matches[customer][other] = overlap, overlap / union_size
    return dict(matches)


@pytest.fixture(params=["as given", "as if large and crowded"])
def at_any_scale(request, monkeypatch) -> None:
    if request.param != "as given":
        monkeypatch.setattr(set_similarity, "FEW_SETS", 0)
        monkeypatch.setattr(set_similarity, "CROWD", 2)
        monkeypatch.setattr(joins, "TILE_ROWS", 3)


@pytest.mark.usefixtures("at_any_scale")
def test_most_similar_customers_match_brute_force(purchases, alike):
    expected = [
        (*customer, rank, other, *matches[other])
        for customer, matches in alike.items()
        for rank, other in enumerate(
            sorted(matches, key=lambda other: (-matches[other][1], other))[:5], 1
        )
    ]
    assert collect_sorted(customers.find_most_similar_customers(purchases)) == sorted(
        expected
    )


@pytest.mark.usefixtures("at_any_scale")
def test_lookalikes_have_no_false_positives_or_missing_customers(purchases, alike):
    actual = collect_sorted(customers.find_lookalikes(purchases))
    assert all(
        alike[state, customer][other] == (overlap, jaccard)
        for state, customer, other, overlap, jaccard in actual
    )
    assert len({row[:2] for row in actual}) == len(actual) == len(alike)


def test_sets_are_shuffled_before_exploding_signatures(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(set_similarity, "FEW_SETS", 0)
    profiles_df = set_similarity.build_profiles(
        spark.range(2).selectExpr("'CA'", "id", "explode(sequence(id, id + 11))")
    )
    assert collect_sorted(
        set_similarity.find_nearest_neighbours(profiles_df, 1),
        "member",
        "match",
        "shared",
    ) == [(0, 1, 11), (1, 0, 11)]
    shuffled = set().union(*shuffled_columns(written_plans))
    assert "items" in shuffled and "signature" not in shuffled


def test_small_sets_are_shuffled_before_exploding_subsets(spark, written_plans):
    chain_df = spark.range(3).selectExpr(
        "'CA'", "string(id)", "explode(sequence(id, id + 3))"
    )
    communities_df = set_similarity.find_communities(
        set_similarity.build_profiles(chain_df)
    )
    assert collect_sorted(communities_df, "member", "community", "size") == [
        (member, "0", 3) for member in "012"
    ]
    shuffled = set().union(*shuffled_columns(written_plans))
    assert "items" in shuffled and "bucket_1" not in shuffled


def test_products_are_encoded_as_ids_before_profile_shuffle(spark, written_plans):
    purchases_df = spark.range(2).selectExpr(
        "'CA'", "string(id)", "explode(sequence(id, id + 69))"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        profiles_df = set_similarity.build_profiles(purchases_df)
    shuffles = shuffled_columns(written_plans)
    assert {"group", "profile", "item"} in shuffles and not any(
        {"name", "size"} <= columns for columns in shuffles
    )
    assert collect_sorted(
        set_similarity.find_similar_members_approx(profiles_df),
        "member",
        "match",
        "shared",
    ) == [("0", "1", 69), ("1", "0", 69)]


def test_skewed_leading_items_do_not_drop_matches(purchases, alike, monkeypatch):
    monkeypatch.setattr(set_similarity, "BUSY_LEAD", 200)
    best_matches = {
        customer: min(matches, key=lambda other: (-matches[other][1], other))
        for customer, matches in alike.items()
    }
    expected = [
        (*customer, 1, other, *alike[customer][other])
        for customer, other in best_matches.items()
    ]
    assert collect_sorted(
        customers.find_most_similar_customers(purchases, 1)
    ) == sorted(expected)


def test_large_sets_at_similarity_threshold_have_full_exact_recall_and_high_approx_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(large_sets, "ITEMS_PER_SLICE", 200)
    rng = random.Random(14)
    unions = [rng.sample(range(600), 200) for _ in range(100)]
    sets = {
        f"C{n}-{offset}": union[offset : offset + 150]
        for n, union in enumerate(unions)
        for offset in (0, 50)
    }
    rows = [
        ("CA", customer, f"P{item}")
        for customer, items in sets.items()
        for item in items
    ]
    purchases_df = table(
        spark, "shipping_state string, customer_id string, product_name string", rows
    )
    exact_matches = collect_sorted(
        customers.find_most_similar_customers(purchases_df).drop("match_rank")
    )
    expected_pairs = [
        (f"C{n}-{offset}", f"C{n}-{50 - offset}")
        for n in range(100)
        for offset in (0, 50)
    ]
    assert exact_matches == sorted(("CA", *pair, 100, 0.5) for pair in expected_pairs)
    approx_matches = collect_sorted(customers.find_lookalikes(purchases_df))
    assert set(approx_matches) <= set(exact_matches) and len(
        approx_matches
    ) >= 0.9 * len(exact_matches)


@pytest.mark.usefixtures("at_any_scale")
def test_audiences_match_connected_components(purchases, alike):
    labels = component_labels(
        (customer, (customer[0], other))
        for customer, matches in alike.items()
        for other in matches
    )
    sizes = Counter(labels.values())
    expected = [
        (*customer, label[1], sizes[label]) for customer, label in labels.items()
    ]
    assert collect_sorted(customers.build_audiences(purchases)) == sorted(expected)


@pytest.fixture(scope="module")
def shopping() -> list[dict]:
    rng = random.Random(13)
    return [
        {
            "customer_id": rng.choice(
                [f"C{n}", f"C{n}", f"C{n}", "marketplace", "marketplace", None, ""]
            ),
            "order_id": f"order-{n}-{rng.randrange(4)}",
            "order_date": TODAY - timedelta(rng.randint(-5, 300)),
            "category": rng.choice([*"ABCDEF"[n % 6] * 5, *"ABCDEF", None, ""]),
            "quantity": rng.randint(1, 5),
            "revenue": rng.choice([0, 5, 20, 300]),
        }
        for n in range(300)
        for _ in range(rng.randint(1, 12))
    ]


def assert_good_segments(
    members: list, features: dict[str, np.ndarray], segments_table
) -> None:
    assert sorted(member.customer_id for member in members) == sorted(features)
    points = np.array([features[member.customer_id] for member in members])
    labels = np.array([member.segment for member in members])
    centroid_distances = distances(
        points, np.array([points[labels == n].mean(axis=0) for n in range(5)])
    )
    assigned_distances = centroid_distances[np.arange(len(labels)), labels]
    assert [member.distance for member in members] == pytest.approx(assigned_distances)
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (assigned_distances**2).sum() <= 1.2 * best_k_means_cost(points, 5)
    assert dict(collect_sorted(segments_table.read(), "segment", "size")) == Counter(
        labels.tolist()
    )


def test_taste_segments_are_nearly_optimal(spark, warehouse, shopping):
    spend = defaultdict(lambda: np.zeros(6))
    for line in shopping:
        if line["customer_id"] and line["category"]:
            spend[line["customer_id"]]["ABCDEF".index(line["category"])] += line[
                "revenue"
            ]
    members = segments.segment_by_taste(
        make_silver_df(spark, shopping), warehouse
    ).collect()
    shares = {
        customer: amounts / amounts.sum()
        for customer, amounts in spend.items()
        if amounts.any()
    }
    assert_good_segments(members, shares, warehouse.table(segments.TASTE_SEGMENTS))
    for member in members:
        amounts = spend[member.customer_id]
        assert (float(member.total_spend), member.top_category) == (
            amounts.sum(),
            "ABCDEF"[amounts.argmax()],
        )


def test_behaviour_segments_are_nearly_optimal(spark, warehouse, shopping):
    lines_by_customer = defaultdict(list)
    for line in shopping:
        if line["customer_id"] and line["order_date"] <= TODAY:
            lines_by_customer[line["customer_id"]].append(line)
    metrics = {
        customer: (
            min((TODAY - line["order_date"]).days for line in customer_lines),
            len({line["order_id"] for line in customer_lines}),
            sum(line["quantity"] for line in customer_lines),
            sum(line["revenue"] for line in customer_lines),
        )
        for customer, customer_lines in lines_by_customer.items()
    }
    log_metrics = np.log1p(list(metrics.values()))
    members = segments.segment_by_behaviour(
        make_silver_df(spark, shopping), warehouse, TODAY
    ).collect()
    features = dict(
        zip(
            metrics,
            (log_metrics - log_metrics.mean(axis=0)) / log_metrics.std(axis=0),
            strict=True,
        )
    )
    assert_good_segments(
        members, features, warehouse.table(segments.BEHAVIOUR_SEGMENTS)
    )
    assert {member.customer_id: member[1:5] for member in members} == metrics


@pytest.mark.parametrize("buyers", [0, 1, 3])
def test_identical_customers_share_one_segment(spark, warehouse, buyers):
    silver_df = make_silver_df(spark, [{"customer_id": f"C{n}"} for n in range(buyers)])
    for members_df in (
        segments.segment_by_taste(silver_df, warehouse),
        segments.segment_by_behaviour(silver_df, warehouse, TODAY),
    ):
        assert collect_sorted(members_df, "segment", "distance") == [(0, 0.0)] * buyers
