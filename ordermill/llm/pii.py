"""Detect PII in documents using a conditional random field (CRF) and four fixed regex patterns.

The patterns deterministically match e-mail and IP addresses, card numbers and international phone numbers. The CRF adds
the entity types in its training data: by default names, street addresses, national phone numbers, social security
numbers, bank accounts and obfuscated e-mail addresses. The scan requires no shuffle.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import lengths_to_bounds, segment_counts
from ordermill.llm.spans import MASK, SPANS_TYPE, mask_spans
from ordermill.llm.tagger import Tagger
from ordermill.llm.texts import Texts, byte_set, map_texts

MAX_EXAMPLES = 5_000


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Group 1 captures the match. A trailing alternative consumes a run of characters that cannot start a match, which
# keeps the search linear in the length of that run.
PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
# Validators apply to both regex and CRF spans. Kinds without a validator always pass.
VALIDATORS = {
    "email": re.compile(r"@|[\[(]at[\])]", re.IGNORECASE).search,
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
    "ssn": lambda value: len(_extract_digits(value)) == 9,
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,38}").fullmatch,
    "name": lambda value: len(value.split()) <= 5 and not value.isupper(),
    "address": lambda value: 2 <= len(value.split()) <= 8
    and bool(_extract_digits(value)),
}

_PREFILTER_BYTES = byte_set(b"0123456789@")


def train(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train the CRF on ``text`` and ground-truth ``spans``, e.g. from ``pii_examples.generate_labelled_examples``.

    At most ``max_examples`` rows are sampled by hash. Null texts are skipped and null spans are treated as empty.
    Training data that contains no words is rejected.
    """
    ordered_examples = (
        examples.select("text", "spans")
        .dropna(subset="text")
        .orderBy(F.xxhash64("text", "spans"))
    )
    rows = ordered_examples.limit(max_examples).collect()
    labelled_spans = [
        [(span.kind, span.start, span.end) for span in row.spans or ()] for row in rows
    ]
    return Tagger([row.text for row in rows], labelled_spans)


def find(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start offset and then by ``PATTERNS`` order.

    Base spans are the leftmost non-overlapping matches of each regex that pass validation. A CRF span is added if it
    passes validation and overlaps no base span. Null or empty text has no spans. Null ids and duplicate rows are
    preserved, and empty input produces empty output. Time and memory are linear in the text length.
    """
    return _with_spans(docs.select("doc_id", "text"), tagger)


def redact(docs: DataFrame, tagger: Tagger, mask: str = MASK) -> DataFrame:
    """Replace spans detected by :func:`find` with ``mask``, preserving all rows and columns. Null text stays null."""
    annotated_docs = _with_spans(
        docs.select(F.struct("*").alias("row"), "text"), tagger
    )
    redacted_row = F.col("row").withField(
        "text", mask_spans(F.col("row.text"), F.col("spans"), mask)
    )
    return annotated_docs.select(F.inline(F.array(redacted_row)))


def _with_spans(docs: DataFrame, tagger: Tagger) -> DataFrame:
    def detect_spans(texts: Texts) -> list:
        crf_spans = defaultdict(list)
        for doc_index, *span in tagger.tag(texts):
            crf_spans[doc_index].append(span)
        spans = [[] for _ in texts.bounds[1:]]
        for doc_index in {
            *crf_spans,
            *np.flatnonzero(
                segment_counts(texts.translated(_PREFILTER_BYTES), texts.bounds)
            ).tolist(),
        }:
            spans[doc_index] = _merge_spans(
                texts.data[texts.bounds[doc_index] : texts.bounds[doc_index + 1]],
                crf_spans[doc_index],
            )
        return [spans]

    return map_texts(docs, detect_spans, f"spans {SPANS_TYPE}")


def _merge_spans(
    text_bytes: np.ndarray, crf_spans: list[tuple[str, int, int]]
) -> list[tuple]:
    text = text_bytes.tobytes().decode(errors="replace")
    regex_spans = sorted(_find_regex_spans(text), key=lambda span: span[1])
    starts = [span[1] for span in regex_spans]
    max_ends = [0, *accumulate((span[2] for span in regex_spans), max)]
    char_offsets = lengths_to_bounds(text_bytes & 0xC0 != 0x80)
    accepted_spans = []
    for kind, *byte_offsets in crf_spans:
        start, end = char_offsets[byte_offsets].tolist()
        if max_ends[bisect_left(starts, end)] <= start and VALIDATORS.get(kind, bool)(
            text[start:end]
        ):
            accepted_spans.append((kind, start, end, False))
    return sorted(regex_spans + accepted_spans, key=lambda span: span[1])


def _find_regex_spans(text: str) -> Iterator[tuple]:
    for kind, pattern in PATTERNS.items():
        if kind != "email" or "@" in text:
            for match in pattern.finditer(text):
                if match[1] and VALIDATORS.get(kind, bool)(match[1]):
                    yield kind, *match.span(), True
