"""Tests for hash-based suffix sorting and repeated-passage removal, checked against brute force."""

import random

import numpy as np
import pytest

from ordermill.llm import repeats
from ordermill.llm.suffix_sort import HASH_BASE, TruncatedSuffixes
from tests.llm import brute_force
from tests.llm.corpus import corpus, generate_prose
from tests.support import collect_sorted


def run_repeat_removal(docs_df, **options) -> list[tuple]:
    rows = collect_sorted(repeats.remove_repeats(docs_df, **options))
    return [
        (doc_id, size, list(map(tuple, spans)), remaining_bytes)
        for doc_id, size, spans, remaining_bytes in rows
    ]


@pytest.mark.parametrize("base", [HASH_BASE, 1], ids=["sound", "colliding"])
def test_suffixes_are_sorted_even_if_hashes_collide(base, monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.choice(np.uint8([0, 1, 200]), (60, 12))
    rows, offsets, buckets = (rng.integers(high, size=700) for high in (60, 8, 3))
    suffixes = TruncatedSuffixes(matrix, 5, base)
    if base == HASH_BASE:
        monkeypatch.delattr(np, "lexsort")
    order, group_starts = suffixes.sort(suffixes.at(rows, offsets), buckets)
    keys = [
        (bucket, bytes(matrix[row, offset : offset + 5]))
        for bucket, row, offset in zip(buckets, rows, offsets)
    ]
    assert order.tolist() == sorted(range(700), key=keys.__getitem__)
    assert [keys[i] for i in order[group_starts]] == sorted(set(keys))


@pytest.mark.parametrize(("length", "crowd"), [(50, 4096), (50, 3), (9, 20)])
def test_repeat_removal_matches_brute_force(spark, length, crowd):
    rng = random.Random(length + crowd)
    passages = [generate_prose(rng, rng.randint(3, 60)) for _ in range(12)] + [
        "a" * 200,
        "ab" * 90,
        "\x00" * 70,
        "é😀" * 40,
    ]

    def sample_excerpt() -> str:
        passage = rng.choice(passages)
        return passage[
            rng.randrange(8) : rng.randrange(len(passage) * 2)
        ] + generate_prose(rng, rng.randrange(4))

    texts = {
        rng.randrange(-(2**62), 2**62): "".join(
            sample_excerpt() for _ in range(rng.randrange(7))
        )
        for _ in range(600)
    }
    actual = run_repeat_removal(
        corpus(spark, texts.items()),
        min_length=length,
        bytes_per_bucket=30_000,
        crowd=crowd,
    )
    assert actual == brute_force.remove_repeated_spans(texts, length)


def test_repeat_removal_handles_edge_cases(spark):
    passage = "".join(map(chr, range(65, 115)))
    long_text = generate_prose(random.Random(1), 80_000)
    texts = {
        0: None,
        1: "",
        2: f"{passage} {passage}",
        3: passage[:25],
        4: passage[25:],
        5: passage[1:],
        6: f"<{passage}{passage}>",
    }
    texts |= {
        7: long_text,
        8: f"new {long_text} end",
        9: "z" * 1_000_000,
        10: "z" * 500_000 + "y",
    }
    expected = brute_force.remove_repeated_spans(texts)
    assert expected[6] == (6, 102, [(1, 101)], b"<>")
    docs_df = corpus(spark, [*texts.items(), (6, texts[6]), (None, passage)])
    assert run_repeat_removal(docs_df) == [
        (None, 50, [], passage.encode()),
        *expected[:7],
        *expected[6:],
    ]


@pytest.mark.parametrize("texts", [{}, {1: "too short"}])
def test_repeat_removal_handles_empty_corpus_and_text_below_min_length(spark, texts):
    assert run_repeat_removal(
        corpus(spark, texts.items())
    ) == brute_force.remove_repeated_spans(texts)
