"""Tests for distributed operators against brute-force results, including code paths for large or skewed input."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from ordermill.operators import (
    components,
    edit_distance,
    itemsets,
    joins,
    ranking,
    set_similarity,
)
from tests.brute_force import levenshtein, component_labels
from tests.support import table, collect_sorted


def test_semi_and_anti_joins_are_null_safe(spark):
    df = table(spark, "key string, n int", [(None, 1), ("", 2), ("a", 3), ("a", 3)])
    keys_df = table(spark, "key string", [(None,), ("a",)])
    assert collect_sorted(joins.semi_join(df, keys_df), "n") == [(1,), (3,), (3,)]
    assert collect_sorted(joins.without(df, keys_df), "n") == [(2,)]


def test_tiled_join_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 5)
    rows = [("hot" if n % 3 else f"key {n % 7}", n) for n in range(60)]
    left_df, right_df = (
        table(spark, f"key string, {side} int", rows) for side in ("a", "b")
    )
    expected = sorted(
        (key, a, b) for key, a in rows for other_key, b in rows if key == other_key
    )
    assert collect_sorted(joins.tiled_join(left_df, right_df, ["key"], "b")) == expected


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    candidate_ids = {
        n
        for (n,) in joins.bloom_prefilter(
            spark.range(100_000), spark.range(0, 100_000, 100)
        ).collect()
    }
    assert set(range(0, 100_000, 100)) <= candidate_ids
    assert len(candidate_ids) < 1_010


@pytest.mark.parametrize("rows_for_one_task", [0, 1000])
def test_ranks_are_exact_with_and_without_group_splitting(
    spark, monkeypatch, rows_for_one_task
):
    monkeypatch.setattr(ranking, "ROWS_FOR_ONE_TASK", rows_for_one_task)
    rng = random.Random(7)
    rows = [
        (n, rng.choice(["hot", "hot", "", None]), rng.randrange(40)) for n in range(300)
    ] + [(300, "lone", 0)]
    df = table(spark, "id int, group string, value int", rows)
    groups = defaultdict(list)
    for n, group, value in rows:
        groups[group].append((value, n))

    numbered_df = ranking.with_row_numbers(
        df, ["group"], ["value", "id"], "number", "size"
    )
    assert collect_sorted(numbered_df, "id", "number", "size") == [
        (n, sorted(groups[group]).index((value, n)) + 1, len(groups[group]))
        for n, group, value in rows
    ]
    descending_values = sorted({value for _, _, value in rows}, reverse=True)
    dense_ranked_df = ranking.with_dense_ranks(df, {"rank": "value"})
    assert collect_sorted(dense_ranked_df, "id", "rank") == [
        (n, descending_values.index(value) + 1) for n, _, value in rows
    ]
    assert collect_sorted(
        ranking.with_percent_ranks(df, ["group"], {"rank": "value"}), "id", "rank"
    ) == [
        (
            n,
            sum(other < value for other, _ in groups[group])
            / max(len(groups[group]) - 1, 1),
        )
        for n, group, value in rows
    ]


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 60)
    nodes = [f"n{n}" for n in random.Random(8).sample(range(1000), 400)]
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], leaf) for leaf in nodes[201:380]),
        ("é", "z"),
        ("z", "é"),
    ]
    components_df = components.connected_components(
        table(spark, "a string, b string", edges).repartition(6)
    )
    assert collect_sorted(components_df) == sorted(component_labels(edges).items())


@pytest.mark.parametrize("block_limit", [3, 1000])
def test_finds_all_pairs_within_edit_distance(spark, monkeypatch, block_limit):
    monkeypatch.setattr(edit_distance, "BLOCK_LIMIT", block_limit)
    rng = random.Random(9)
    texts = ["", "a", "é😀", "Kettle", "Compact Travel Kettle", "ab" * 20]
    for _ in range(200):
        text = rng.choice(texts)
        position = rng.randint(0, len(text))
        texts.append(
            text[:position]
            + rng.choice(["", "a", "b", "É", "😀"])
            + text[position + rng.randint(0, 1) :]
        )
    distinct_texts = sorted(set(texts))
    candidate_pairs = (
        (a, b) for a, b in combinations(distinct_texts, 2) if abs(len(a) - len(b)) <= 2
    )
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := levenshtein(a, b)) <= 2
    ]
    assert (
        collect_sorted(
            edit_distance.find_close_pairs(
                table(spark, "text string", zip(distinct_texts))
            )
        )
        == expected
    )


@pytest.mark.parametrize("common_items", [3, 8])
def test_similarity_link_count_is_linear_for_near_duplicates(spark, common_items):
    items_expr = f"explode(array_append(sequence(-{common_items}, -1), int(id)))"
    profiles_df = set_similarity.build_profiles(
        spark.range(2000).selectExpr("'group'", "string(id)", items_expr)
    )
    assert (
        1999
        <= set_similarity.build_similarity_links(profiles_df, 1).count()
        <= 5 * 2000
    )


def test_frequent_itemsets_and_association_rules_match_brute_force(spark):
    rng = random.Random(10)
    baskets = [rng.choices("abcdefgé", k=rng.randint(1, 9)) for _ in range(80)]
    baskets.append([*"abcdefgé", *(f"wholesale {n}" for n in range(300))])
    support_counts = Counter(
        items
        for basket in baskets
        for size in range(1, 9)
        for items in combinations(sorted(set(basket) & set("abcdefgé")), size)
    )
    frequent_counts = {
        items: count for items, count in support_counts.items() if count >= 5
    }
    basket_items_df = table(
        spark,
        "basket int, item string",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )

    itemsets_df = itemsets.frequent_sets(basket_items_df, Fraction(1, 20), 3)
    assert collect_sorted(itemsets_df, "items", "baskets") == collect_sorted(
        table(spark, "items array<string>, n bigint", frequent_counts.items())
    )
    rules = itemsets.association_rules(itemsets_df, Fraction(1, 2)).collect()
    assert sorted((tuple(rule.base), rule.add_on) for rule in rules) == sorted(
        (antecedent, consequent)
        for items, count in frequent_counts.items()
        for consequent in items
        if (antecedent := tuple(item for item in items if item != consequent))
        and 2 * count >= frequent_counts[antecedent]
    )


@pytest.mark.parametrize("tile_items", [4, 1000])
def test_repeated_pair_counts_are_exact_across_basket_sizes(
    spark, monkeypatch, tile_items
):
    monkeypatch.setattr(itemsets, "TILE_ITEMS", tile_items)
    rng = random.Random(11)
    baskets = {
        (group, n): rng.sample(range(30), rng.choice([1, 2, 3, 25]))
        for group in "xy"
        for n in range(15)
    }
    pair_counts = Counter(
        (group, *pair)
        for (group, _), items in baskets.items()
        for pair in combinations(sorted(items), 2)
    )
    rows = [(*basket, item) for basket, items in baskets.items() for item in items]
    pairs_df = itemsets.find_repeated_pairs(
        table(spark, "group string, basket int, item int", rows)
    )
    assert collect_sorted(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
