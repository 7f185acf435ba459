"""Exact candidate verification in families spanning many tiles: correctness against brute force, and cost bounds."""

import random
import tracemalloc
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ordermill.llm import families
from ordermill.llm.arrays import lengths_to_bounds
from ordermill.llm.shingles import OverlapCounter, ShingleSets
from ordermill.sources.scratch import materialize
from tests.support import table, collect_sorted

THRESHOLD = Fraction(4, 5)
MEMBERS_PER_TILE = 10
TEMPLATE = frozenset(range(-40, 0))


def pack_shingle_sets(sets: list[frozenset]) -> ShingleSets:
    return ShingleSets(
        np.int64([shingle for shingles in sets for shingle in sorted(shingles)]),
        lengths_to_bounds([*map(len, sets)]),
    )


def run_confirm(spark, rows: list[tuple[int, frozenset]]) -> list[tuple]:
    family_id = min(doc_id for doc_id, _ in rows)
    num_tiles = len(rows) // MEMBERS_PER_TILE
    schema = (
        "doc_id long, shingles array<long>, n_shingles long, family long, tiles int"
    )
    shingles_df = table(
        spark,
        schema,
        [
            (doc_id, sorted(shingles), len(shingles), family_id, num_tiles)
            for doc_id, shingles in rows
        ],
    )
    return collect_sorted(
        families.verify_candidates(
            materialize(shingles_df),
            THRESHOLD,
            MEMBERS_PER_TILE * families.MIN_TILE_CAPACITY,
        )
    )


def brute_force_components(rows: list[tuple[int, frozenset]]) -> list[tuple]:
    components: dict[int, frozenset] = {}
    for (left_id, left), (right_id, right) in combinations(rows, 2):
        if left_id != right_id and len(left & right) >= THRESHOLD * len(left | right):
            merged = components.get(left_id, frozenset([left_id])) | components.get(
                right_id, frozenset([right_id])
            )
            components |= dict.fromkeys(merged, merged)
    return sorted((node, min(component)) for node, component in components.items())


def test_overlap_counter_counts_common_and_rare_shingles():
    rng = random.Random(3)
    sets = [
        frozenset(
            int(rng.paretovariate(0.3)) % 10**9 for _ in range(rng.randint(1, 90))
        )
        for _ in range(400)
    ]
    counter = OverlapCounter(pack_shingle_sets(sets))
    for i in range(0, 400, 7):
        other_indices = np.delete(np.arange(400), i)
        assert counter.between(i, other_indices).tolist() == [
            len(sets[i] & sets[j]) for j in other_indices
        ]


def test_cell_with_many_small_components_uses_linear_memory():
    pairs = np.arange(4096)[:, None] // 2 * 1000 + np.arange(256)
    sets = ShingleSets(pairs.ravel(), lengths_to_bounds([256] * 4096))
    tracemalloc.start()
    links = sets.spanning_links(THRESHOLD)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert links.tolist() == np.arange(4096).reshape(-1, 2).tolist()
    assert peak_bytes < 16 * sets.shingles.nbytes


@pytest.mark.parametrize(
    ("sets", "false_hopes"),
    [
        (
            [
                TEMPLATE | {*range(n // 12 * 10, n // 12 * 10 + 6), 10_000 + n}
                for n in range(480)
            ],
            0,
        ),
        ([TEMPLATE | {*range(10 * n, 10 * n + 7)} for n in range(479)] + [TEMPLATE], 0),
        # Each set overlaps 14 others below the threshold. Allow one extra cell assignment per false-positive pair.
        ([frozenset(range(5 * n, 5 * n + 45)) for n in range(480)], 7),
    ],
    ids=[
        "groups_on_one_template",
        "linked_only_by_the_template",
        "chain_at_the_threshold",
    ],
)
def test_cell_assignments_per_member_are_bounded(spark, monkeypatch, sets, false_hopes):
    row_counts = []
    original_link_cells = families._link_cells

    def link_cells_spy(cells, threshold):
        row_counts.append(cells.count())
        return original_link_cells(cells, threshold)

    monkeypatch.setattr(families, "_link_cells", link_cells_spy)
    rows = list(enumerate(random.Random(4).sample(sets, len(sets))))
    assert run_confirm(spark, rows) == brute_force_components(rows)
    assert sum(row_counts) < (8 + false_hopes) * len(rows)


def test_varying_set_sizes_negative_ids_and_duplicate_rows_match_brute_force(spark):
    rng = random.Random(5)
    sets = [frozenset(rng.sample(range(17), rng.randint(6, 12))) for _ in range(300)]
    rows = [*enumerate(sets, -100), (-100, sets[0]), (7, sets[1])]
    expected = brute_force_components(rows)
    assert 10 < len({component for _, component in expected})
    assert run_confirm(spark, rows) == expected
