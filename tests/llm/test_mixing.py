"""Tests for per-source targets and balanced sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import cube, mixing, queries
from tests.llm import brute_force
from tests.llm.corpus import corpus, load_texts
from tests.support import snapshot_folder, table, collect_sorted

SIZES_SCHEMA = "doc_id long, source string, size long"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.array([900, 40, 40, 40, 40, 17, 9, 3, 0, 0])
    probabilities = np.linspace(0.05, 0.95, 10)
    outcomes = np.array(
        [cube.run_flight_phase(probabilities, sizes, 2, rng) for _ in range(1500)]
    )
    assert max(len(cube.find_undecided_units(outcome)) for outcome in outcomes) <= 2
    assert np.allclose(outcomes.sum(axis=1), probabilities.sum()) and np.allclose(
        outcomes @ sizes, probabilities @ sizes
    )
    assert np.allclose(outcomes.mean(axis=0), probabilities, atol=0.05)


def test_landing_phase_selects_best_balanced_rounding():
    rounded = cube.landing(
        np.array([0.5, 0.5, 0.5, 0.5, 1.0]),
        np.array([9, 7, 3, 1, 100]),
        np.random.default_rng(0),
    )
    assert rounded.tolist() in ([1, 0, 0, 1, 1], [0, 1, 1, 0, 1])


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes_df = table(
        spark, SIZES_SCHEMA, [(1, "B", 880), (2, "a", 100), (3, "é", 20), (4, None, 0)]
    )
    weights_df = mixing.assign_round_robin_weights(sizes_df)
    assert dict(collect_sorted(weights_df)) == {"B": 1, "a": 2, "é": 3, None: 1}
    targets = dict(
        collect_sorted(
            mixing.compute_source_targets(sizes_df, weights_df), "source", "target"
        )
    )
    assert targets == pytest.approx({"B": 640, "a": 300, "é": 60, None: 0})
    single_source_df = mixing.compute_source_targets(
        sizes_df, weights_df.where("source = 'a'")
    )
    assert dict(collect_sorted(single_source_df, "source", "target")) == {
        "B": 0,
        "a": 300,
        "é": 0,
        None: 0,
    }


def test_sample_balances_word_and_document_counts_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(["hot", "hot", "b", None]), int(rng.lognormvariate(5, 1)))
        for doc_id in range(3000)
    ]
    sizes_df = table(spark, SIZES_SCHEMA, rows)
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.assign_round_robin_weights(sizes_df)
    )
    sample_df = mixing.draw_balanced_sample(sizes_df, targets_df, units_per_flight=100)
    repartitioned_sample_df = mixing.draw_balanced_sample(
        sizes_df.repartition(3), targets_df, units_per_flight=100
    )
    assert collect_sorted(sample_df) == collect_sorted(repartitioned_sample_df)
    sample_pdf = sample_df.toPandas()
    assert sorted(sample_pdf.doc_id) == list(range(3000))
    for _, group in sample_pdf.groupby("source", dropna=False):
        epochs = group.target.iloc[0] / group.source_size.iloc[0]
        assert (group.copies - epochs).abs().max() < 1
        assert group.copies @ group["size"] == pytest.approx(
            group.target.iloc[0], rel=0.001
        )
        assert group.copies.sum() == pytest.approx(epochs * len(group), abs=3)


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        (1, "a " * 400_000, "en", "a"),
        (2, None, None, "b"),
        (3, "", "en", "b"),
        (None, "x y", "en", None),
    ]
    docs_df = corpus(spark, rows + [(4, "one\ttwo\x0bthree\xa0", "en", "c")] * 2)
    sizes_df = mixing.compute_document_sizes(docs_df)
    assert collect_sorted(sizes_df, "doc_id", "size") == [
        (None, 2),
        (1, 400_000),
        (2, 0),
        (3, 0),
        (4, 3),
        (4, 3),
    ]
    sample_df = mixing.draw_balanced_sample(
        sizes_df,
        mixing.compute_source_targets(
            sizes_df, mixing.assign_round_robin_weights(sizes_df)
        ),
    )
    mixed_df = mixing.replicate_sampled_rows(docs_df, sample_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted(mixed_df, "doc_id", "copies")) == {
        (1, "extra"): 1,
        (None, "extra"): 3,
        (4, "extra"): 6,
    }


def test_empty_corpus_returns_no_rows(spark):
    sizes_df = mixing.compute_document_sizes(corpus(spark, []))
    assert mixing.draw_balanced_sample(
        sizes_df,
        mixing.compute_source_targets(
            sizes_df, mixing.assign_round_robin_weights(sizes_df)
        ),
    ).isEmpty()


def test_snapshot_sources_are_within_tolerance_of_their_targets(spark):
    mix_pdf = queries.source_mix(spark, snapshot_folder("sf0.01")).toPandas()
    expected_sizes = {
        doc_id: len(brute_force.words(text))
        for doc_id, text in load_texts("sf0.01").items()
    }
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == expected_sizes
    sources_pdf = mix_pdf.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first")
    )
    assert sources_pdf.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert np.allclose(sources_pdf.taken, sources_pdf.target, rtol=0.02)
    assert mix_pdf.copies.between(0, 3).all()
