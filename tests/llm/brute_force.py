"""Brute-force reference implementations that define the operators' expected results."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None) -> frozenset:
    tokens = words(lowered(text))
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def near_duplicate_groups(texts: dict[int, str | None], threshold: str) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in sorted(texts.items())}
    labels = {doc_id: doc_id for doc_id in shingles}
    min_jaccard = Fraction(threshold)
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if (
            labels[a] != labels[b]
            and overlap
            and overlap >= min_jaccard * (len(left) + len(right) - overlap)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in labels.items()
    ]


def remove_repeated_spans(
    texts: dict[int, str | None], length: int = 50
) -> list[tuple]:
    """Return each document's ID, size in bytes, removed spans and remaining bytes."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                mask[i : i + length] = b"\x01" * length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\x01+", mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return rows


def nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = [vec_id for vec_id in sorted(vectors) if vec_id != query_id]
    others = np.array([vectors[vec_id] for vec_id in ids], dtype=float)
    query = np.array(vectors[query_id], dtype=float)
    similarities = (others * query).sum(axis=1) / (
        np.linalg.norm(others, axis=1) * np.linalg.norm(query)
    )
    return sorted(zip(ids, similarities.tolist()), key=lambda pair: -pair[1])[:k]


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(_digits(match)) <= 19 and _passes_luhn(_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def pattern_spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
