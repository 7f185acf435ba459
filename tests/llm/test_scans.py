"""Tests for PII and secret scanning. All names, numbers and credentials used here are fake."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from ordermill.llm import crf, pii, queries, secrets, trigram_index
from ordermill.llm.pii_examples import generate_labelled_examples
from ordermill.llm.spans import SPANS_TYPE
from ordermill.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from tests.llm import brute_force
from tests.llm.corpus import corpus, generate_prose, load_texts
from tests.support import snapshot_folder, collect_sorted

HEX = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train(generate_labelled_examples(spark))


def make_random_texts(fragments: list[str], count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def assert_spans_match_reference(spans_df, texts: list, patterns: dict) -> None:
    base_spans = {
        row.doc_id: [tuple(span[:3]) for span in row.spans if span.base]
        for row in spans_df.collect()
    }
    assert base_spans == {
        doc_id: brute_force.pattern_spans(text, patterns)
        for doc_id, text in enumerate(texts)
    }
    assert {
        span[0] for spans in base_spans.values() for span in spans
    } == patterns.keys()


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 5, 2])
    scores = rng.normal(size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    expected_labels, expected_marginals = [], []
    for emissions in np.split(scores, lengths.cumsum()[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(emissions))))
        path_scores = emissions[np.arange(len(emissions)), paths].sum(
            axis=1
        ) + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        expected_labels += paths[path_scores.argmax()].tolist()
        expected_marginals.append(
            np.average(np.eye(3)[paths], axis=0, weights=np.exp(path_scores))
        )
    assert crf.viterbi(scores, transitions, lengths).tolist() == expected_labels
    sequences = crf.PackedSequences(lengths)
    marginals, _ = crf.forward_backward(
        scores[sequences.tokens], transitions, sequences
    )
    assert np.allclose(marginals, np.vstack(expected_marginals)[sequences.tokens])


def test_crf_is_accurate_on_held_out_examples(spark, tagger):
    held_out = generate_labelled_examples(spark, 600, seed=9).collect()
    expected = {
        (doc_id, *span[:3])
        for doc_id, row in enumerate(held_out)
        for span in row.spans
        if span.kind != "card"
    }
    tagged_rows = pii.find(
        corpus(spark, [(doc_id, row.text) for doc_id, row in enumerate(held_out)]),
        tagger,
    ).collect()
    predicted = {
        (row.doc_id, *span[:3])
        for row in tagged_rows
        for span in row.spans
        if span.kind != "card"
    }
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))


def test_tagger_learns_new_entity_type_from_custom_examples(spark):
    rng = random.Random(5)
    badge_rows = [
        (
            f"ré {rng.randrange(10, 99)}/X {generate_prose(rng, 4)}",
            [("badge", 3, 7, False)],
        )
        for _ in range(40)
    ]
    examples_df = spark.createDataFrame(
        [*badge_rows, (None, []), ("nothing here", None)],
        f"text string, spans {SPANS_TYPE}",
    )
    spans_df = pii.find(
        corpus(spark, [(1, "ké ño 42/Q ba")]), pii.train(examples_df, max_examples=30)
    )
    assert collect_sorted(spans_df.selectExpr("inline(spans)")) == [
        ("badge", 6, 10, False)
    ]
    with pytest.raises(ValueError, match="needs examples"):
        pii.train(examples_df.where("text IS NULL"))


def test_pii_patterns_match_brute_force(spark, tagger):
    fragments = [
        *"a@@..--  +()é😀\n07",
        "255",
        "256",
        "1.2.3",
        "4111111111111111",
        "555 0100",
        "x.org",
        "0000",
    ]
    texts = [
        *make_random_texts(fragments, 3000),
        None,
        "",
        generate_prose(random.Random(2), 100_000).replace("\n", " ") + " a@b.cd",
    ]
    assert_spans_match_reference(
        pii.find(corpus(spark, enumerate(texts)), tagger),
        texts,
        brute_force.PII_PATTERNS,
    )


def test_long_near_matches_are_scanned_in_linear_time(spark, tagger):
    texts = [
        "a" * 2_000_000 + "@",
        "1" * 1_000_000 + ".1.1.1",
        "+1" + " " * 1_000_000,
        "0" * 5000 + "1.2.3.4",
    ]
    kinds_by_doc = dict(
        collect_sorted(
            pii.find(corpus(spark, enumerate(texts)), tagger).selectExpr(
                "doc_id", "spans.kind"
            )
        )
    )
    assert kinds_by_doc == {0: [], 1: [], 2: [], 3: ["ip"]}


def test_pii_is_redacted_and_other_data_is_preserved(spark, tagger):
    text = "Née 😀, ask Dr. Mira Oakes at 21 Alder Street, (415) 555-0134 or m@example.org.\nSSN 078-05-1120"
    clean_rows = [(2, None), (3, "New Alder had 1,200 in 2024.")]
    docs_df = corpus(
        spark, [(1, text), (1, text), (None, "from 10.0.0.1"), *clean_rows]
    )
    redacted_df = pii.redact(docs_df, tagger, "_")
    redacted_text = "Née 😀, ask Dr. _ at _, _ or _.\nSSN _"
    expected = [(None, "from _"), (1, redacted_text), (1, redacted_text), *clean_rows]
    assert collect_sorted(redacted_df, "doc_id", "text") == expected
    assert collect_sorted(redacted_df.drop("text")) == collect_sorted(
        docs_df.drop("text")
    )
    assert pii.find(corpus(spark, []), tagger).isEmpty()


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.every else any)(
        matches_query(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    ("pattern", "needed"),
    [
        (r"AKIA[A-Z0-9]+", {"aki", "kia"}),
        (r"a[bc]d", {"abd", "acd"}),
        (r"abc|x+", set()),
        (r"[0-9a-f]{24,}", set()),
        (r"(?:abc)?de", set()),
        (r"\p{L}abc", set()),
        (r"[a-z&&[^b]]abc", set()),
    ],
)
def test_extracts_required_trigrams(pattern, needed):
    assert build_trigram_query(pattern).trigrams() == needed
    assert (build_trigram_query(pattern) == MATCH_ALL) == (not needed)


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(4)
    atoms = [
        "a",
        "b",
        "C",
        "ab",
        "[ab]",
        "[^a]",
        ".",
        "(?:ab|bca)",
        "(?:aC?b)",
        r"\b",
        "(?!b)",
        "(?i:c)",
    ]
    texts = ["".join(rng.choices("abcC", k=14)) for _ in range(300)]
    for _ in range(400):
        quantifiers = rng.choices(["", "", "", "?", "+", "*", "{2}", "{1,5}"], k=4)
        pattern = "".join(
            f"(?:{rng.choice(atoms)}){quantifier}" for quantifier in quantifiers
        )
        query = build_trigram_query(pattern)
        assert all(
            matches_query(query, text) for text in texts if re.search(pattern, text)
        ), pattern


def test_persisted_index_returns_exact_results_for_new_queries(spark, tmp_path):
    texts = dict(
        zip(
            range(-200, 1000, 3),
            make_random_texts([*"abcCé "], 399)
            + ["x" * (trigram_index.STRIDE - 2) + "abca"],
        )
    )
    trigram_index.build(corpus(spark, texts.items())).write.parquet(
        str(tmp_path / "index")
    )
    search_queries = [
        build_trigram_query("abca"),
        build_trigram_query("cc[ab]|bab.*aaa"),
    ]
    expected = [
        (doc_id, [matches_query(query, text) for query in search_queries])
        for doc_id, text in texts.items()
    ]
    results_df = trigram_index.search(
        spark.read.parquet(str(tmp_path / "index")), search_queries
    )
    assert collect_sorted(results_df) == [row for row in expected if any(row[1])]


def test_secret_patterns_match_brute_force(spark):
    keywords = ["token", "ToKeN", "to\N{KELVIN SIGN}en", "api_key", "passwd"]
    fragments = [
        *"==:\"'  \né😀x",
        *keywords,
        "abcde",
        HEX[:12],
        "AKIA",
        FAKE_ACCESS_KEY[4:12],
    ]
    texts = [
        *make_random_texts(fragments, 3000),
        None,
        "",
        "token: token: abcdefg",
        FAKE_ACCESS_KEY,
        f"é {HEX} " * 20_000,
    ]
    assert_spans_match_reference(
        secrets.find(corpus(spark, enumerate(texts))),
        texts,
        brute_force.SECRET_PATTERNS,
    )


def test_secrets_are_redacted_without_python_udfs(spark, capsys):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nMADEUP\n-----END RSA PRIVATE KEY-----"
    )
    text = f'\ufeffé token = "{HEX}"\ufeff 😀 {FAKE_ACCESS_KEY} ghp_{"X" * 36} {private_key} db://me:made-up@host'
    docs_df = corpus(
        spark,
        [
            (1, text),
            (1, text),
            (1, "other"),
            (None, f"a {FAKE_ACCESS_KEY}"),
            (2, None),
            (3, ""),
        ],
    )
    redacted_df = secrets.redact(docs_df, mask="_")
    redacted_text = '\ufeffé _"\ufeff 😀 _ _ _ db_host'
    expected = [
        (None, "a _"),
        (1, "other"),
        (1, redacted_text),
        (1, redacted_text),
        (2, None),
        (3, ""),
    ]
    assert collect_sorted(redacted_df, "doc_id", "text") == expected
    assert collect_sorted(redacted_df.drop("text")) == collect_sorted(
        docs_df.drop("text")
    )
    assert secrets.find(corpus(spark, [])).isEmpty()
    queries.leaked_secrets(spark, snapshot_folder("sf0.001")).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_rules_without_trigrams_need_no_postings(spark):
    spans_df = secrets.find(
        corpus(spark, [(1, "pin 1234")]), [secrets.SecretRule("pin", "[0-9]{4}")]
    )
    assert collect_sorted(spans_df.selectExpr("inline(spans)")) == [
        ("pin", 4, 8, False)
    ]


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (queries.personal_data, brute_force.PII_PATTERNS),
        (queries.leaked_secrets, brute_force.SECRET_PATTERNS),
    ],
)
def test_snapshot_base_spans_match_brute_force_and_plain_prose_is_not_flagged(
    spark, query, kinds
):
    expected, texts = [], load_texts("sf0.01")
    for doc_id, text in sorted(texts.items()):
        spans = brute_force.pattern_spans(text, kinds)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in kinds)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    actual = collect_sorted(query(spark, snapshot_folder("sf0.01")))
    assert [row[:-1] for row in actual] == expected
    assert all(
        re.search("[0-9]", texts[doc_id]) for doc_id, *_, spans in actual if spans
    )
