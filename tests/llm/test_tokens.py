"""Tests for encoding, token length statistics and sequence packing, checked against the tokenizers library."""

import math
import os
import random
import zlib
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from ordermill.llm import packing, queries, token_counts
from ordermill.llm.texts import Texts
from ordermill.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.llm.corpus import corpus, generate_prose, load_texts
from tests.support import snapshot_folder, table, collect_sorted

EDGE_CASE_FRAGMENTS = [
    *"ab1é'.<\n\n   \t\r\x0b\x1c\x85\xa0\u2003\u3000😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    typical_rows = [
        (doc_id, generate_prose(rng, rng.randrange(80))) for doc_id in range(60)
    ]
    return [
        *typical_rows,
        typical_rows[5],
        (None, "no id"),
        (70, None, None, None),
        (71, ""),
        (72, generate_prose(rng, 30_000)),
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("ordermill.llm.tokens.REMEMBERED_WORDS", 3000)
    rng = random.Random(2)
    encoder = Encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    for count in (0, 1, 800, 800, 800):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(count)
        ] + [""]
        ids, bounds = encoder.encode(Texts.of(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_length_profile_computes_totals_quantiles_and_truncation(
    spark, rows, encode, monkeypatch
):
    monkeypatch.setattr(token_counts, "LENGTHS_PER_BAND", 16)
    lengths = sorted(len(encode(row[1])) for row in rows)
    profile_df = token_counts.compute_length_profile(
        token_counts.compute_length_histogram(corpus(spark, rows))
    )
    assert collect_sorted(
        profile_df, "length", "documents", "total_tokens", "kept_tokens"
    ) == [
        (
            length,
            count,
            sum(lengths),
            sum(min(doc_length, length) for doc_length in lengths),
        )
        for length, count in Counter(lengths).items()
    ]
    limits = [*range(260), 2048, 10**7]
    assert collect_sorted(
        token_counts.compute_truncation_totals(profile_df, limits)
    ) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(lengths) - truncated_tokens,
            truncated_tokens,
        )
        for limit in limits
        for truncated_tokens in [sum(max(length - limit, 0) for length in lengths)]
    ]
    quantiles = [0, 0.2, 0.5, 0.99, 1]
    expected = [
        (q, lengths[max(math.ceil(Fraction(str(q)) * len(lengths)) - 1, 0)])
        for q in quantiles
    ]
    assert (
        sorted(
            collect_sorted(token_counts.compute_length_quantiles(profile_df, quantiles))
        )
        == expected
    )


def test_limit_below_min_length_truncates_all_documents(spark):
    profile_df = token_counts.compute_length_profile(
        table(spark, "length long, documents long", [(5, 1), (9, 1), (5, 1)])
    )
    assert collect_sorted(
        token_counts.compute_truncation_totals(profile_df, [0, 4, 5])
    ) == [(0, 3, 0, 19), (4, 3, 12, 7), (5, 1, 15, 4)]


def assert_gapless(packed_df, context_length: int) -> int:
    end_offsets = Counter()
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= context_length
    return len(end_offsets)


def test_documents_round_trip_through_packed_sequences(spark, rows, encode):
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(corpus(spark, rows), context=128),
        context=128,
        items_per_partition=100,
    )
    sequences = dict(
        collect_sorted(packing.build_sequences(packed_df), "sequence_id", "ids")
    )
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    )
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*encode(text), 0], dtype="<u4")
        bounds = sorted({0, *range(len(ids), 0, -128)})
        expected.update(
            (doc_id, i, start, ids[start : bounds[i + 1]].tobytes())
            for i, start in enumerate(bounds[:-1])
        )
    assert actual == expected
    assert_gapless(packed_df, 128)


def test_merging_underfull_bins_reduces_waste_from_small_partitions(spark):
    rng = random.Random(3)
    lengths = [rng.randint(1, 60) for _ in range(1500)]
    pieces_df = table(
        spark, "length long, offset string", [(length, "stale") for length in lengths]
    )
    assert (
        assert_gapless(
            packing.pack_pieces(pieces_df, 1000, items_per_partition=10), 1000
        )
        <= 1.15 * sum(lengths) / 1000
    )


def test_packing_terminates_when_no_pieces_can_share_a_bin(spark):
    pieces_df = table(spark, "length long", [(6,)] * 50)
    assert (
        assert_gapless(packing.pack_pieces(pieces_df, 10, items_per_partition=5), 10)
        == 50
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bin_ids, offsets = packing.best_fit(np.array([5, 7, 3, 5, 1]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 0, 4], [0, 0, 7, 5, 0])


def test_piece_longer_than_context_raises(spark):
    with pytest.raises(PySparkException, match="from 1 to 10"):
        packing.pack_pieces(table(spark, "length long", [(11,)]), 10)


def test_snapshot_corpus_packing_is_near_optimal(spark, encode):
    packed_df = queries.packed_pieces(spark, snapshot_folder("sf0.001"))
    ids_by_doc = {
        doc_id: np.array([*encode(text), 0], dtype="<u4")
        for doc_id, text in load_texts().items()
    }
    pieces = packed_df.collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == sum(map(len, ids_by_doc.values()))
    assert (
        assert_gapless(packed_df, 2048) <= sum(map(len, ids_by_doc.values())) / 2048 + 2
    )


def test_empty_corpus_returns_no_rows(spark):
    empty_df = corpus(spark, [])
    profile_df = token_counts.compute_length_profile(
        token_counts.compute_length_histogram(empty_df)
    )
    assert (
        profile_df.isEmpty()
        and token_counts.compute_truncation_totals(profile_df, [8]).isEmpty()
    )
    assert packing.build_sequences(
        packing.pack_pieces(packing.tokenize_and_split(empty_df))
    ).isEmpty()
