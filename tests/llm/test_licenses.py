"""Tests for the suffix automaton and the licence scan."""

import random
import re

from ordermill.llm import licenses, queries
from ordermill.llm.license_templates import TEMPLATES, LicenseTemplate
from ordermill.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.corpus import corpus, generate_prose, load_texts
from tests.support import snapshot_folder, collect_sorted

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
FULL_TEXTS = {template.label: template.text for template in TEMPLATES}


def test_matching_statistics_and_occurrences_match_brute_force():
    rng = random.Random(1)
    for _ in range(100):
        sequences = [bytes(rng.choices(b"abc", k=rng.randint(1, 14))) for _ in range(3)]
        text, automaton = bytes(rng.choices(b"abcd", k=30)), SuffixAutomaton(sequences)
        for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
            expected = {
                (sequence_index, position): match_length
                for match_length in range(1, end + 1)
                for sequence_index, sequence in enumerate(sequences)
                for position in range(len(sequence) + 1)
                if sequence[:position].endswith(text[end - match_length : end])
            }
            assert length == max(expected.values(), default=0)
            assert automaton.occurrences(state, length, 1) == expected


def test_matches_are_chained_across_edits_and_best_overlapping_template_is_selected(
    spark,
):
    filler = generate_prose(random.Random(2), 200_000)
    texts = [
        f"{filler} {FULL_TEXTS['mit'].replace('this software', 'the Alder Toolkit')}",
        FULL_TEXTS["bsd-3-clause"].replace("the copyright holder", "Alder Ltd"),
        FULL_TEXTS["bsd-2-clause"] + FULL_TEXTS["gpl-2"].upper(),
        FULL_TEXTS["mit"][:200] + filler[:500] + FULL_TEXTS["mit"][200:],
        filler,
    ]
    findings_df = licenses.scan_licenses(corpus(spark, enumerate(texts)))
    expected_labels = [["mit"], ["bsd-3-clause"], ["bsd-2-clause", "gpl-2"], [], []]
    assert collect_sorted(findings_df.selectExpr("doc_id", "findings.label")) == list(
        enumerate(expected_labels)
    )
    ((start, end, _, _, coverage),) = findings_df.filter("doc_id = 0").first().findings
    assert (start, end) == (200_000, findings_df.filter("doc_id = 0").first().n_words)
    assert coverage == (end - start - 3) / (end - start - 1)


def test_long_excerpts_are_labelled_and_all_excerpts_are_scored(spark, tmp_path):
    grant = FULL_TEXTS["mit"].partition(":")[0]
    # The three appended words match the third BSD clause, which must not outrank the complete two-clause licence.
    texts = [
        grant,
        " ".join(grant.split()[:20]),
        FULL_TEXTS["bsd-2-clause"] + "The copyright holder",
        "CC BY-NC",
    ]
    texts += [generate_prose(random.Random(3), 100), None]
    corpus(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = queries.license_findings(spark, str(tmp_path))
    expected = [
        ("mit", 67 / 87),
        ("", 20 / 87),
        ("bsd-2-clause", 1),
        ("cc-by-nc", 1),
        ("", 0),
        ("", 0),
    ]
    assert collect_sorted(findings_df, "doc_id", "labels", "score") == [
        (doc_id, *row) for doc_id, row in enumerate(expected)
    ]


def test_finds_every_phrase_occurrence_within_document_boundaries(spark):
    rows = [
        (1, "CC_BY-nc, cc by\nNC; cc by ncé; cc by"),
        (2, "nc"),
        (None, "cc by nc"),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    findings_df = licenses.scan_licenses(corpus(spark, rows).coalesce(1)).selectExpr(
        "doc_id", "n_words", "findings.first_word"
    )
    assert collect_sorted(findings_df) == [
        (None, 3, [0]),
        (1, 11, [0, 3]),
        (2, 1, []),
        (3, 0, []),
        (4, 0, []),
        (4, 0, []),
    ]
    overlapping_df = licenses.scan_licenses(
        corpus(spark, [(1, "no no no")]), [LicenseTemplate("own", "no no", phrase=True)]
    )
    assert collect_sorted(overlapping_df.selectExpr("findings.first_word")) == [
        ([0, 1],)
    ]
    assert licenses.scan_licenses(corpus(spark, [])).isEmpty()


def test_phrases_in_snapshot_corpus_match_brute_force(spark):
    expected = []
    for doc_id, text in sorted(load_texts("sf0.01").items()):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute_force.lowered(text)
        )
        labels_by_offset = {
            offset: label
            for offset in range(len(words))
            for phrase, label in PHRASES.items()
            if " ".join(words[offset : offset + len(phrase.split())]) == phrase
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_offset),
                *offset_bounds,
                ",".join(sorted(set(labels_by_offset.values()))),
            )
        )
    findings_df = queries.license_findings(spark, snapshot_folder("sf0.01"))
    assert collect_sorted(findings_df.drop("labels", "score")) == expected
    assert {("", 0), ("gpl-3", 1), ("mit", 1)} <= set(
        collect_sorted(findings_df, "labels", "score")
    )
