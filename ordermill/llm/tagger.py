"""Span tagging with a conditional random field (CRF) over word shapes. Each line is one sequence.

A word's shape maps each run of lowercase letters to ``a``, each uppercase letter to ``A`` and each digit to ``9``, so
``(415)`` becomes ``(999)``. A word's features are its own shape, its neighbours' shapes and nearby cue words.
"""

import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm import crf
from ordermill.llm.arrays import lengths_to_bounds, mark_run_starts, find_runs
from ordermill.llm.texts import Texts, Words, to_binary_array

SHAPE_OFFSETS = (0, -1, 1)
CUE_OFFSETS = (0, -1, 1, 2)
MIN_CUE_COUNT = 4

_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
        + bytes(range(0x80, 0x100)),
        b"9" * 10 + b"A" * 26 + b"a" * (26 + 0x80),
    ),
    dtype=np.uint8,
)
_TRAILING_PUNCTUATION = string.punctuation.encode()
_LEADING_PUNCTUATION = _TRAILING_PUNCTUATION.translate(None, b"+(")


def _extract_shape_features(shape: bytes) -> list[tuple]:
    """Return the features of a word shape, from most specific to most general."""
    stripped = shape.lstrip(b"\"'").rstrip(b".,;:!?\"'")
    punctuation = bytes(sorted(set(stripped.translate(None, b"aA9"))))
    return [
        ("shape", stripped),
        ("outline", re.sub(rb"(.)\1+", rb"\1\1", stripped)),
        ("marks", punctuation, b"9" in stripped, b"a" in stripped),
        ("digits", min(stripped.count(b"9"), 24), b"A" in stripped),
        ("ending", shape[-1:].strip(b"aA9")),
    ]


class Tagger:
    """A CRF tagger trained on ``texts`` and their labelled ``spans``, given as (kind, start, end) in code points."""

    def __init__(self, texts: Sequence[str], spans: Sequence[Sequence[tuple]]):
        examples = Texts.of(pa.array(texts, pa.string()))
        words = examples.words()
        if not len(words.starts):
            raise ValueError("A tagger needs examples with words.")
        word_counts = Counter(word.lower() for word in words.values.tolist())
        cues = (
            word
            for word, count in word_counts.items()
            if count >= MIN_CUE_COUNT and word.islower()
        )
        self._cues = pa.array(sorted(cues), pa.large_binary())
        true_labels = _align_labels(texts, spans, examples, words)
        self._labels = [None, *sorted(set(true_labels) - {None})]
        lengths = _line_lengths(examples, words)
        self._numbers: dict[tuple, int] = {}
        features = [
            np.array(
                [
                    [
                        self._numbers.setdefault(name, len(self._numbers))
                        for name in names
                    ]
                    for names in table
                ]
            )[codes]
            for table, codes in self._features(words, lengths)
        ]
        model = crf.train(
            np.hstack(features),
            np.array(list(map(self._labels.index, true_labels))),
            lengths,
        )
        # The extra row of zeros handles features not seen during training.
        # Scores are relative to the untagged label, so float32 stays accurate enough on long lines.
        self._weights = np.pad(
            model.weights - model.weights[:, :1], ((0, 1), (0, 0))
        ).astype(np.float32)
        _, self._kinds = np.unique(
            [label[0] if label else "" for label in self._labels], return_inverse=True
        )
        self._continues = np.array(
            [bool(label and not label[1]) for label in self._labels]
        )
        is_invalid = self._continues & (self._kinds[:, None] != self._kinds)
        self._transitions = np.float32(
            np.where(is_invalid, -np.inf, model.transitions - model.transitions[0, 0])
        )

    def tag(self, texts: Texts) -> Iterator[tuple[int, str, int, int]]:
        """Yield (text index, kind, start, end) for each predicted span, with byte offsets relative to its text."""
        words = texts.words()
        if not len(words.starts):
            return
        lengths = _line_lengths(texts, words)
        scores = np.zeros((len(words.starts), len(self._labels)), dtype=np.float32)
        for table, codes in self._features(words, lengths):
            feature_ids = [
                [self._numbers.get(name, -1) for name in names] for names in table
            ]
            scores += self._weights[feature_ids].sum(axis=1).take(codes, axis=0)
        line_starts = lengths_to_bounds(lengths)[:-1]
        scores[np.ix_(line_starts, self._continues)] = -np.inf
        labels = crf.viterbi(scores, self._transitions, lengths)
        span_starts, span_lengths = find_runs(~self._continues[labels])
        is_tagged = labels[span_starts] > 0
        for first_word, word_count in zip(
            span_starts[is_tagged].tolist(), span_lengths[is_tagged].tolist()
        ):
            text_index = int(np.searchsorted(words.bounds, first_word, "right")) - 1
            end = int(words.ends[first_word + word_count - 1])
            value = (
                texts.data[words.starts[first_word] : end]
                .tobytes()
                .lstrip(_LEADING_PUNCTUATION)
            )
            start = end - len(value) - int(texts.bounds[text_index])
            if value := value.rstrip(_TRAILING_PUNCTUATION):
                yield text_index, self._labels[labels[first_word]][
                    0
                ], start, start + len(value)

    def _features(
        self, words: Words, lengths: np.ndarray
    ) -> Iterator[tuple[list[list[tuple]], np.ndarray]]:
        """Yield a feature name table and each word's row index per feature template. The last row means missing."""
        word_texts = Texts.of(words.values)
        char_classes = word_texts.translated(_SHAPE_OF_BYTE)
        mask = mark_run_starts(char_classes) | (char_classes != ord("a"))
        mask[word_texts.bounds[:-1]] = True
        shapes = to_binary_array(
            char_classes[mask], lengths_to_bounds(mask)[word_texts.bounds]
        ).dictionary_encode()
        shape_features = [
            _extract_shape_features(shape)
            for shape in [*shapes.dictionary.tolist(), b""]
        ]
        for offset in SHAPE_OFFSETS:
            table = [[(offset, feature) for feature in row] for row in shape_features]
            yield table, _shift_codes(shapes.indices.to_numpy(), offset, lengths)
        cues = (
            pc.index_in(to_binary_array(*word_texts.lowered()), value_set=self._cues)
            .fill_null(-1)
            .to_numpy()
        )
        for offset in CUE_OFFSETS:
            yield [[(offset, cue)] for cue in range(len(self._cues) + 1)], _shift_codes(
                cues, offset, lengths
            )


def _shift_codes(codes: np.ndarray, offset: int, lengths: np.ndarray) -> np.ndarray:
    """Return the code ``offset`` positions from each word, or -1 if that position is outside the word's line."""
    bounds = lengths_to_bounds(lengths)
    for _ in range(abs(offset)):
        codes = np.roll(codes, -np.sign(offset))
        codes[bounds[1:] - 1 if offset > 0 else bounds[:-1]] = -1
    return codes


def _line_lengths(texts: Texts, words: Words) -> np.ndarray:
    lengths = np.diff(np.searchsorted(words.starts, texts.line_starts()))
    return lengths[lengths > 0]


def _align_labels(
    texts: Sequence[str],
    spans: Sequence[Sequence[tuple]],
    examples: Texts,
    words: Words,
) -> list:
    """Return a BIO-style label per word: (kind, is first word) for the span it overlaps, or None outside any span."""
    labels = [None] * len(words.starts)
    for text, text_spans, offset in zip(texts, spans, examples.bounds):
        for kind, start, end in text_spans:
            first_word = np.searchsorted(
                words.ends, offset + len(text[:start].encode()), "right"
            )
            for word_index in range(
                first_word,
                np.searchsorted(words.starts, offset + len(text[:end].encode())),
            ):
                labels[word_index] = (kind, bool(word_index == first_word))
    return labels
