"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once. ``n`` distinct lengths require at least ``n * (n - 1) / 2`` tokens, so even 10**14 tokens
produce a histogram of only millions of rows. All other statistics are derived from its suffix sums.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.tokens import map_tokens
from ordermill.sources.scratch import materialize

LENGTHS_PER_BAND = 256


def compute_length_histogram(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Count the ``documents`` of each ``length`` in tokens.

    Null and empty texts have length 0, duplicate rows are counted separately, and empty input returns no rows.
    Histograms of several corpora can be unioned and used as one.
    """

    def count_lengths(
        _: pa.RecordBatch, ids: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.diff(bounds), return_counts=True)),
            names=["length", "documents"],
        )

    return _merge_histogram_counts(
        map_tokens(
            docs.select("text"),
            count_lengths,
            "length long, documents long",
            tokenizer_file,
        )
    )


def _merge_histogram_counts(histogram: DataFrame) -> DataFrame:
    return histogram.groupBy("length").agg(F.sum("documents").alias("documents"))


def compute_length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to the histogram, returning one row per distinct ``length``.

    ``longer_documents`` and ``longer_tokens`` sum over all greater lengths, the smallest of which is ``next_length``.
    ``quantile`` is the fraction of documents of at most this length, and ``kept_tokens`` is how many of
    ``total_tokens`` remain when every document is truncated to this length.
    """
    banded = materialize(_merge_histogram_counts(histogram)).selectExpr(
        "*", "length * documents AS tokens", f"length div {LENGTHS_PER_BAND} AS band"
    )
    higher_bands = Window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_bands = higher_bands.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = banded.groupBy("band").agg(
        F.sum("documents").alias("documents"),
        F.sum("tokens").alias("tokens"),
        F.min("length").alias("length"),
    )
    # This unpartitioned window has one row per non-empty band, bounded by maximum text length rather than corpus size.
    band_totals = band_totals.select(
        "band",
        F.min("length").over(higher_bands).alias("length_above"),
        *(
            F.sum(name).over(higher_bands).alias(f"{name}_above")
            for name in ("documents", "tokens")
        ),
        *(
            F.sum(name).over(all_bands).alias(f"total_{name}")
            for name in ("documents", "tokens")
        ),
    )
    longer_in_band = (
        Window.partitionBy("band")
        .orderBy(F.desc("length"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_sums = banded.join(band_totals, "band").select(
        "length",
        "documents",
        F.coalesce(F.min("length").over(longer_in_band), "length_above").alias(
            "next_length"
        ),
        *(
            (
                F.zeroifnull(F.sum(name).over(longer_in_band))
                + F.zeroifnull(f"{name}_above")
            ).alias(f"longer_{name}")
            for name in ("documents", "tokens")
        ),
        "total_documents",
        "total_tokens",
    )
    return suffix_sums.selectExpr(
        "*",
        "(total_documents - longer_documents) / total_documents AS quantile",
        "total_tokens - longer_tokens + length * longer_documents AS kept_tokens",
    )


def compute_truncation_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``truncated_documents``, ``kept_tokens`` and ``lost_tokens`` for each ``context_limit``.

    An empty profile returns no rows.
    """
    if min(limits, default=0) < 0:
        raise ValueError("A context limit cannot be negative.")
    sentinel_row = profile.filter(
        "documents + longer_documents = total_documents"
    ).withColumns(
        {
            "length": F.lit(0),
            "next_length": F.col("length"),
            "longer_documents": F.col("total_documents"),
            "longer_tokens": F.col("total_tokens"),
        }
    )
    return (
        profile.unionByName(sentinel_row)
        .withColumn(
            "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
        )
        .filter(
            "length <= context_limit AND (context_limit < next_length OR next_length IS NULL)"
        )
        .selectExpr(
            "context_limit",
            "longer_documents AS truncated_documents",
            "total_tokens - longer_tokens + context_limit * longer_documents AS kept_tokens",
            "longer_tokens - context_limit * longer_documents AS lost_tokens",
        )
    )


def compute_length_quantiles(profile: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``length`` that covers at least that fraction of documents."""
    if not all(0 <= share <= 1 for share in shares):
        raise ValueError("A share lies between 0 and 1.")
    decimal_shares = F.lit([Decimal(str(share)) for share in sorted(set(shares))]).cast(
        "array<decimal(16,15)>"
    )
    rank_sql = "greatest(1, ceil(share * total_documents))"
    return (
        profile.withColumn("share", F.explode(decimal_shares))
        .filter(
            f"total_documents - longer_documents - {rank_sql} BETWEEN 0 AND documents - 1"
        )
        .selectExpr("double(share) AS share", "length")
    )
