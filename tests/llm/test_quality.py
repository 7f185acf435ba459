"""Tests for text statistics, robust estimation and quality filtering. The low-quality documents are synthetic."""

import random

import numpy as np
import pandas as pd
import pytest

from ordermill.llm import quality, queries, robust
from tests.llm import brute_force
from tests.llm.corpus import corpus, generate_prose
from tests.support import snapshot_folder, table, collect_sorted

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "é😀",
        "\n",
        "\n",
        " \t",
        "\r",
        "\x0b",
        "#|",
        "\xa0",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        "word" * 500_000,
        generate_prose(rng, 150_000) * 2,
    ]
    stats_df = quality.compute_text_statistics(corpus(spark, enumerate(texts)))
    expected = [
        (doc_id, *brute_force.text_statistics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted(stats_df, "doc_id", *COUNT_COLUMNS) == expected


def test_centre_and_scatter_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(2)
    scatter = np.array([[4, 1.8], [1.8, 1]])
    points = np.vstack(
        [
            rng.multivariate_normal([3, -1], scatter, 2400),
            np.full((600, 2), [-3.0, 5.0]),
        ]
    )
    rows = [(None, list(point)) for point in points] + [("one", [1.0, 2.0])]
    vectors_df = table(spark, "key string, vector array<double>", rows)
    estimates = {
        row.key: row for row in robust.fit(vectors_df, ["key"], [0.01, 0.01]).collect()
    }
    whitening = np.reshape(estimates[None].whitening, (2, 2))
    estimated_scatter = np.linalg.inv(whitening.T @ whitening)
    assert estimates[None].centre == pytest.approx([3, -1], abs=0.15)
    assert (
        np.allclose(estimated_scatter / estimated_scatter[1, 1], scatter, rtol=0.1)
        and 0.9 < estimated_scatter[1, 1] < 1.7
    )
    assert estimates["one"].centre == [1, 2]


def test_outliers_are_detected_per_language_and_source(spark):
    rng = random.Random(3)

    def make_tabular_text() -> str:
        return generate_prose(rng, 200).replace(" ", " | ")

    inlier_rows = [
        (doc_id, generate_prose(rng, rng.randint(25, 400))) for doc_id in range(80)
    ] + [(80, generate_prose(rng, 100_000))]
    inlier_rows += [
        (doc_id, make_tabular_text(), "en", "tables") for doc_id in range(100, 160)
    ] + [(160, generate_prose(rng, 90), None, None)] * 2
    outliers = [
        make_tabular_text(),
        generate_prose(rng, 200).upper(),
        " ".join(f"{word} " * 4 for word in generate_prose(rng, 50).split()),
    ]
    base_rule_failures = [
        None,
        "",
        generate_prose(rng, 19),
        generate_prose(rng, 30) + " " + "again " * 13,
    ]
    docs_df = corpus(
        spark,
        [
            *inlier_rows,
            (None, generate_prose(rng, 20)),
            *enumerate(outliers, 200),
            *enumerate(base_rule_failures, 300),
        ],
    )
    rejected = collect_sorted(
        quality.judge(docs_df).where("NOT kept"), "doc_id", "base_failed"
    )
    assert rejected == [
        (200, False),
        (201, False),
        (202, False),
        (300, True),
        (301, True),
        (302, True),
        (303, True),
    ]
    assert collect_sorted(quality.filter_by_quality(docs_df)) == collect_sorted(
        docs_df.where("doc_id IS NULL OR doc_id < 200")
    )


def test_duplicate_lines_or_doubled_words_alone_reject_a_document(spark):
    rng = random.Random(4)
    words = generate_prose(rng, 350).split()
    lines = [" ".join(words[start : start + 5]) for start in range(0, 350, 5)]
    doubled_words_text = " ".join(
        f"{word} {word}" if i % 4 == 0 else word for i, word in enumerate(words)
    )
    texts = [generate_prose(rng, 300) for _ in range(80)] + [
        "\n".join(lines + lines[::-1]),
        doubled_words_text,
    ]
    rejected_df = quality.judge(corpus(spark, enumerate(texts))).where("NOT kept")
    assert collect_sorted(rejected_df, "doc_id", "n_repeat_words", "base_failed") == [
        (80, 0, False),
        (81, 0, False),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_corpus_without_valid_documents_keeps_no_rows(spark, rows):
    assert collect_sorted(
        quality.judge(corpus(spark, rows)), "doc_id", "distance", "kept"
    ) == [(1, None, False)] * len(rows)


def test_filter_decisions_agree_with_quality_labels(spark):
    folder = snapshot_folder("sf0.01")
    labelled_pdf = (
        queries.quality_verdicts(spark, folder)
        .toPandas()
        .merge(pd.read_parquet(f"{folder}/labels.parquet"))
    )
    pass_rate = labelled_pdf[~labelled_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.1
