"""Licence scanning with a word-level generalised suffix automaton built from licence templates.

Each document passes through the automaton once, regardless of the number of templates, yielding the longest template
match ending at each word. Matches that occur in the same order in the document and template are chained, so a licence
is detected even if names were filled in or sentences edited. The scan requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.llm.arrays import mark_run_starts, find_runs
from ordermill.llm.license_templates import TEMPLATES, LicenseTemplate
from ordermill.llm.suffix_automaton import SuffixAutomaton
from ordermill.llm.texts import Texts, Words, byte_set, map_texts

MIN_MATCH_WORDS = 3
MAX_GAP = 12
MIN_COVERAGE = 0.85
# This many matching words, roughly a full grant of rights, identify a licence regardless of template coverage.
SUFFICIENT_MATCH_WORDS = 60

_WORD_BYTES = byte_set(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
)
_SCAN_SCHEMA = (
    "n_words long, "
    "findings array<struct<first_word: long, end_word: long, label: string, phrase: boolean, coverage: double>>, "
    "score double"
)


class _MatchChain(NamedTuple):
    """Chained matches against one template, spanning document words ``start`` to ``end`` with ``covered`` matched."""

    covered: int
    start: int
    end: int
    template_end: int


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each document for licences and return ``doc_id``, ``n_words``, ``findings`` (in text order) and ``score``.

    A finding contains the zero-based word span from ``first_word`` to ``end_word`` (exclusive), the template's
    ``label`` and ``phrase``, and ``coverage``, the fraction of template words matched. Every occurrence of a phrase is
    a finding. Other templates require ``min_coverage`` or ``SUFFICIENT_MATCH_WORDS`` matching words. Overlaps between
    them are resolved by preferring matches that reach ``min_coverage``, then more matching words, then higher coverage,
    then earlier position. Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.

    ``score`` is the highest coverage of any complete phrase or match chain, reported or not, or 0 if there is none.

    Null or empty text yields no words or findings. Null ids and duplicate rows are preserved, and empty input produces
    empty output.
    """
    scanner = _LicenseScanner(templates, min_coverage)
    return map_texts(docs_df.select("doc_id", "text"), scanner.measure, _SCAN_SCHEMA)


def _words(texts: Texts) -> Words:
    return texts.lowered().words(_WORD_BYTES)


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        words = _words(
            Texts.of(pa.array([template.text for template in templates], pa.string()))
        )
        self._sizes = np.diff(words.bounds).tolist()
        if min(self._sizes, default=0) == 0:
            raise ValueError("A scan needs templates, each with at least one word.")
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        sequences = np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        self._automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])
        self._templates = templates
        self._min_coverage = min_coverage
        self._shortest = min(MIN_MATCH_WORDS, *self._sizes)

    def measure(self, texts: Texts) -> list:
        words = _words(texts)
        tokens = (
            pc.index_in(words.values, value_set=self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        doc_indices = words.owners()
        # Out-of-vocabulary words reset the automaton, so the spans between them can be scanned independently.
        starts, lengths = find_runs(mark_run_starts(tokens >= 0, doc_indices))
        is_candidate = (tokens[starts] >= 0) & (lengths >= self._shortest)
        starts = starts[is_candidate]
        lengths = lengths[is_candidate]
        spans = np.column_stack(
            [
                starts,
                starts + lengths,
                doc_indices[starts],
                starts - words.bounds[doc_indices[starts]],
            ]
        )
        matches = defaultdict(lambda: defaultdict(dict))
        for start, stop, doc_index, first_word in spans.tolist():
            statistics = self._automaton.matching_statistics(
                tokens[start:stop].tolist()
            )
            for end, (state, max_length) in enumerate(statistics, first_word + 1):
                if max_length >= self._shortest:
                    for (
                        template_index,
                        template_end,
                    ), length in self._automaton.occurrences(
                        state, max_length, self._shortest
                    ).items():
                        matches[doc_index][template_index][
                            end - length, template_end - length
                        ] = length
        results = [
            self._assess(matches[doc_index])
            for doc_index in range(len(texts.bounds) - 1)
        ]
        return [
            np.diff(words.bounds),
            [findings for findings, _ in results],
            [score for _, score in results],
        ]

    def _assess(
        self, matches: dict[int, dict[tuple[int, int], int]]
    ) -> tuple[list[tuple], float]:
        """Compute a document's findings and score from its maximal matches.

        ``matches`` has the form ``{template_index: {(start, template_start): length}}``.
        """
        findings, candidates, score = [], [], 0.0
        for template_index, lengths in matches.items():
            (label, _, is_phrase), size = (
                self._templates[template_index],
                self._sizes[template_index],
            )
            if is_phrase:
                findings += [
                    (offset, offset + size, label, True, 1.0)
                    for (offset, _), length in lengths.items()
                    if length == size
                ]
            else:
                for chain in _chain_matches(lengths):
                    score = max(score, chain.covered / size)
                    is_partial = chain.covered < self._min_coverage * size
                    if not is_partial or chain.covered >= SUFFICIENT_MATCH_WORDS:
                        candidates.append(
                            (
                                is_partial,
                                -chain.covered,
                                size,
                                chain.start,
                                chain.end,
                                label,
                            )
                        )
        if findings:
            score = 1.0
        used_positions: set[int] = set()
        for _, negated_covered, size, start, end, label in sorted(candidates):
            if used_positions.isdisjoint(range(start, end)):
                used_positions.update(range(start, end))
                findings.append((start, end, label, False, -negated_covered / size))
        return sorted(findings), score


def _chain_matches(matches: dict[tuple[int, int], int]) -> Iterator[_MatchChain]:
    """Yield the best chain ending at each match against one template, allowing gaps of up to ``MAX_GAP`` words."""
    active_chains: list[_MatchChain] = []
    for (start, template_start), length in sorted(matches.items()):
        active_chains = [
            chain for chain in active_chains if chain.end + MAX_GAP >= start
        ]
        best_chain = _MatchChain(length, start, start + length, template_start + length)
        for chain in active_chains:
            gain = length - max(
                0, chain.end - start, chain.template_end - template_start
            )
            if gain > 0 and chain.covered + gain > best_chain.covered:
                best_chain = best_chain._replace(
                    covered=chain.covered + gain, start=chain.start
                )
        active_chains.append(best_chain)
        yield best_chain
