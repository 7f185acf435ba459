"""Filter documents by quality using two fixed rules and multivariate outlier detection.

Each document is represented by a feature vector of ratios and means. A robust centre and covariance are estimated for
each peer group (same language and source), and outliers are rejected by Mahalanobis distance. No per-language threshold
tuning is needed, and low-quality documents cannot inflate the estimate while they make up less than 25% of a group.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import robust
from ordermill.llm.arrays import (
    mark_run_starts,
    segment_counts,
    concat_ranges,
    splitmix64,
)
from ordermill.llm.rows import drop_documents
from ordermill.llm.texts import (
    NON_WHITESPACE_BYTES,
    Texts,
    Words,
    byte_set,
    map_texts,
    window_hashes,
)
from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MIN_PEER_GROUP_SIZE = 50
# Expected rejection rate for normally distributed vectors. Real statistics have far heavier tails.
OUTLIER_TAIL_PROBABILITY = 1e-7

# Feature expressions and their minimum standard deviations; smaller differences carry no quality signal. Square roots
# stabilise the variance of ratios. Length is excluded because a long document does not imply low quality.
FEATURES = {
    "ln(word_chars / n_words)": 0.07,
    "sqrt(n_symbols / word_chars)": 0.035,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.09,
    "n_dup_lines / (n_lines + 1)": 0.06,
    "n_repeat_words / n_words": 0.06,
    "n_stutters / n_words": 0.02,
}

_STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long, n_non_letters long, n_stutters long"
)
_SYMBOLS = byte_set(b"#*$%&|<>")
_CAPITALS = byte_set(bytes(range(ord("A"), ord("Z") + 1)))
_NON_LETTERS = (
    byte_set(bytes(byte for byte in range(0x80) if not chr(byte).isalpha()))
    & NON_WHITESPACE_BYTES
)
_CONTINUATION_BYTES = byte_set(bytes(range(0x80, 0xC0)))
_NON_NEWLINE_BYTES = ~byte_set(b"\n")


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts over each full text. All counts are 0 for null or empty text.

    ``n_words`` counts words split on ASCII whitespace and ``word_chars`` their code points. Of these, ``n_symbols``
    counts ``#*$%&|<>``, ``n_capitals`` A to Z and ``n_non_letters`` non-letter ASCII characters. ``n_lines`` counts
    non-blank lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by an 8-gram that repeats within the text, and ``n_stutters`` words identical to the previous word.
    """
    return map_texts(
        docs.select("doc_id", "lang", "source", "text"),
        _compute_batch_statistics,
        _STATISTICS_SCHEMA,
    )


def _compute_batch_statistics(texts: Texts) -> list[np.ndarray]:
    words = texts.words()
    n_symbols, n_capitals, n_non_letters, n_excluded_bytes = (
        segment_counts(texts.translated(table), texts.bounds)
        for table in (
            _SYMBOLS,
            _CAPITALS,
            _NON_LETTERS,
            _CONTINUATION_BYTES | ~NON_WHITESPACE_BYTES,
        )
    )
    n_lines, n_distinct_lines = _count_lines(texts, words)
    # Salt with the document index so that identical words share a hash only within the same document.
    hashes = splitmix64(words.hashes() + words.owners().astype(np.uint64))
    n_repeat_words = _count_repeated_words(words, hashes)
    n_adjacent_repeats = segment_counts(~mark_run_starts(hashes), words.bounds)
    sizes = [np.diff(words.bounds), np.diff(texts.bounds) - n_excluded_bytes]
    return [
        *sizes,
        n_symbols,
        n_lines - n_distinct_lines,
        n_repeat_words,
        n_lines,
        n_capitals,
        n_non_letters,
        n_adjacent_repeats,
    ]


def _count_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.words(_NON_NEWLINE_BYTES)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    doc_indices = lines.owners()[has_word]
    distinct_line_docs = (
        np.unique(
            doc_indices << 32
            | lines.values.dictionary_encode().indices.to_numpy()[has_word]
        )
        >> 32
    )
    return np.bincount(doc_indices, minlength=len(texts.bounds) - 1), np.bincount(
        distinct_line_docs, minlength=len(texts.bounds) - 1
    )


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    doc_indices = words.owners()
    ngram_hashes = window_hashes(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        doc_indices[: len(ngram_hashes)] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    keys = ngram_hashes[starts]
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    is_repeated = np.zeros(len(doc_indices), dtype=bool)
    if len(duplicate_keys):
        repeat_starts = starts[
            duplicate_keys.take(np.searchsorted(duplicate_keys, keys), mode="clip")
            == keys
        ]
        is_repeated[
            concat_ranges(repeat_starts, np.full(len(repeat_starts), REPEAT_WINDOW))
        ] = True
    return segment_counts(is_repeated, words.bounds)


def judge(
    docs: DataFrame,
    min_peers: int = MIN_PEER_GROUP_SIZE,
    tail_probability: float = OUTLIER_TAIL_PROBABILITY,
) -> DataFrame:
    """Return :func:`compute_text_statistics` for each row, plus ``base_failed``, ``distance`` and the ``kept`` flag.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty texts) or over 30% repeated words.
    These rows are rejected, have a null ``distance`` and are excluded from fitting. A source with fewer than
    ``min_peers`` other rows in a language falls back to the language-wide estimate. A null language or source forms
    its own group, the cut-off is inclusive, duplicate rows each count, and empty input produces empty output.
    """
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    stats = materialize(compute_text_statistics(docs)).withColumn(
        "base_failed", F.expr(base_failed)
    )
    stats = stats.withColumn(
        "vector", F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURES)))
    )
    groups_expr = "inline(array(struct(false AS pooled, source), struct(true AS pooled, if(false, source, NULL) AS source)))"
    vectors = stats.filter("NOT base_failed").selectExpr("lang", groups_expr, "vector")
    estimates = robust.fit(
        vectors, ["lang", "pooled", "source"], list(FEATURES.values())
    )
    pooled_estimates = estimates.filter("pooled").selectExpr(
        "lang", "centre AS pooled_centre", "whitening AS pooled_whitening"
    )
    fallback_exprs = (
        f"if(size > {min_peers}, {name}, pooled_{name}) AS {name}"
        for name in ("centre", "whitening")
    )
    peer_estimates = materialize(
        lookup_join(
            estimates.filter("NOT pooled"), pooled_estimates, ["lang"]
        ).selectExpr("lang", "source", *fallback_exprs)
    )
    max_distance = (
        robust.chi_square_quantile(1 - tail_probability, len(FEATURES)) ** 0.5
    )
    return (
        lookup_join(stats, peer_estimates, ["lang", "source"])
        .withColumn(
            "distance", F.sqrt(robust.squared_mahalanobis_distance(len(FEATURES)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
        .drop("vector", "centre", "whitening")
    )


def filter_by_quality(
    docs: DataFrame,
    min_peers: int = MIN_PEER_GROUP_SIZE,
    tail_probability: float = OUTLIER_TAIL_PROBABILITY,
) -> DataFrame:
    """Return the rows that pass :func:`judge`, preserving all columns.

    If a row is rejected, all rows with its ``doc_id`` are dropped. Rows with a null id cannot be matched and are kept.
    """
    return drop_documents(
        docs, judge(docs, min_peers, tail_probability).filter("NOT kept")
    )
