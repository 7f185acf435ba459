"""Tests for the LSH forest and near-duplicate grouping, checked against brute force."""

import random

import numpy as np
import pytest

from ordermill.llm import families, lsh_forest, near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import corpus, generate_prose
from tests.support import table, collect_sorted


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_prefix_depth_adapts_to_local_density():
    dense = [[0, 1, 1, 1, 1, 1, 1, 1, n] for n in range(30)] + [
        [0, 1, 1, 1, 2, 2, 2, 2, n] for n in range(30)
    ]
    sparse = [
        [*prefix, 0, 0, 0, 0]
        for prefix in (
            [0, 5, 5, 5, 0],
            [0, 5, 5, 5, 1],
            [0, 5, 5, 6, 1],
            [1, 5, 5, 6, 1],
        )
    ]
    pairs = set(zip(*lsh_forest.find_neighbour_pairs(np.uint8(dense + sparse))))
    intra_cluster_pairs = {
        (a, b) for a in range(60) for b in range(a + 1, a + 9) if a // 30 == b // 30
    }
    assert pairs == intra_cluster_pairs | {(60, 61)}


@pytest.mark.parametrize(
    "tile", [near_duplicates.SHINGLES_PER_TILE, 20_000], ids=["one_tile", "many_tiles"]
)
def test_dense_star_and_chain_components_match_brute_force(spark, tile):
    rng = random.Random(1)
    cluster_text = generate_prose(rng, 160)
    star_centre = generate_prose(rng, 70)
    chain_words = generate_prose(rng, 900).split()
    texts = [
        apply_random_edits(rng, cluster_text, rng.randint(0, 4)) for _ in range(250)
    ] + [star_centre]
    texts += [apply_random_edits(rng, star_centre, 1) for _ in range(250)] + [
        generate_prose(rng, 40) for _ in range(50)
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 700, 15)]
    rng.shuffle(texts)
    components_df = near_duplicates.find_duplicate_components(
        corpus(spark, enumerate(texts)), 0.85, tile=tile
    )
    assert collect_sorted(components_df) == brute_force.near_duplicate_groups(
        dict(enumerate(texts)), "0.85"
    )


def test_finds_near_duplicates_among_many_documents_with_shared_boilerplate(spark):
    def make_page(name: str, num_unique_words: int) -> str:
        return " ".join(
            [f"shared{n}" for n in range(44)]
            + [f"{name}x{n}" for n in range(num_unique_words)]
        )

    # The last two share 40 of 46 shingles but are not neighbours in any tree. Other pairs share at most 40 of 77.
    texts = [make_page(f"page{n}", 34) for n in range(20_000)] + [
        make_page("copy11", 3),
        make_page("copy12", 3),
    ]
    components_df = near_duplicates.find_duplicate_components(
        corpus(spark, enumerate(texts)), 0.85
    )
    assert collect_sorted(
        components_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(20_001, 20_000)]


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_prefix_group_stays_connected_across_tasks_and_batches(spark, batch_rows):
    rng, rows, expected = random.Random(3), [], []
    for label, (group_size, same_sketch) in enumerate(
        [(60, False), (9, False), (8, False), (8, True), (2, True)]
    ):
        first_id = len(rows)
        sketch = rng.randbytes(lsh_forest.SIGNATURE_LENGTH // 4)
        for doc_id in range(first_id, first_id + group_size):
            # The group shares a signature prefix only in the first tree.
            signature = bytes([label] * lsh_forest.MIN_DEPTH) + rng.randbytes(
                lsh_forest.SIGNATURE_LENGTH - lsh_forest.MIN_DEPTH
            )
            rows.append(
                (
                    doc_id,
                    signature,
                    sketch if same_sketch else rng.randbytes(len(sketch)),
                )
            )
            if same_sketch or group_size > lsh_forest.NUM_NEIGHBOURS:
                expected.append((doc_id, first_id))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 43)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    links_df = lsh_forest.find_candidate_links(
        table(session, "doc_id long, signature binary, sketch binary", rows), 0.85
    )
    assert (
        collect_sorted(
            families.find_link_components(
                table(spark, "doc_id long, other_id long", collect_sorted(links_df))
            )
        )
        == expected
    )


def test_near_duplicate_detection_handles_edge_cases(spark):
    rng = random.Random(2)
    words = generate_prose(rng, 24).split()
    other_words = generate_prose(rng, 23).split()
    long_text = generate_prose(rng, 200_000)
    texts = [
        None,
        "",
        " \n",
        "One  two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 9),
    ]
    texts += [
        " ".join(part) for part in (words, words[:21], other_words, other_words[:20])
    ]
    expected = brute_force.near_duplicate_groups(dict(enumerate(texts)), "0.85")
    assert [doc_id for doc_id, _, _, is_kept in expected if not is_kept] == [4, 9, 11]
    docs_df = corpus(spark, [*enumerate(texts), (3, texts[3]), (None, texts[3])])
    assert collect_sorted(near_duplicates.find_duplicate_components(docs_df, 0.85)) == [
        (None, 1, None, True),
        *expected[:4],
        *expected[3:],
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert near_duplicates.find_duplicate_components(corpus(spark, [])).isEmpty()
