"""An inverted index from trigrams to documents, using only built-in Spark functions.

Each posting row holds a ``trigram``, a ``block`` of 64 consecutive document ids, and a ``documents`` bitmap with one
bit per id. Intersections and unions of postings become bitwise operations per block, and even a trigram that appears
in every document does not create a hot key.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.trigram_queries import MATCH_ALL, Query

STRIDE = 4096


def build(docs: DataFrame) -> DataFrame:
    """Build postings for all trigrams in each text, skipping rows with no ``doc_id`` or fewer than 3 characters.

    ASCII letters are lowercased and each run of non-ASCII characters becomes one placeholder. Persist the index to
    test new rules later. If it is searched directly instead, Spark pushes the trigram filter down to the scan and
    builds only the required postings.
    """
    normalized = F.lower(F.regexp_replace("text", r"[^\x00-\x7F]+", "\x1a")).cast(
        "binary"
    )
    return (
        docs.filter("doc_id IS NOT NULL AND octet_length(text) > 0")
        .select(F.col("doc_id").cast("long").alias("doc_id"), normalized.alias("bytes"))
        .selectExpr(
            "doc_id", "bytes", f"explode(sequence(1, length(bytes), {STRIDE})) AS at"
        )
        .selectExpr("doc_id", f"substring(bytes, at, {STRIDE + 2}) AS bytes")
        .selectExpr(
            "doc_id",
            "bytes",
            "explode(if(length(bytes) < 3, NULL, sequence(1, length(bytes) - 2))) AS at",
        )
        .selectExpr(
            "string(substring(bytes, at, 3)) AS trigram",
            "shiftright(doc_id, 6) AS block",
            "doc_id",
        )
        .groupBy("trigram", "block")
        .agg(F.expr("bit_or(shiftleft(1L, int(doc_id & 63))) AS documents"))
    )


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``doc_id`` that matches at least one query, with one Boolean per query in ``satisfied``.

    ``MATCH_ALL`` cannot be evaluated from postings and is reported as not satisfied.
    """
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    bitmaps = (
        F.lit(0).cast("long") if query == MATCH_ALL else _evaluate_query(query)
        for query in queries
    )
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "documents"))).alias(
                "postings"
            )
        )
        .select("block", F.array(*bitmaps).cast("array<long>").alias("bitmaps"))
        .selectExpr("block", "bitmaps", "explode(sequence(0, 63)) AS bit")
        .selectExpr(
            "64 * block + bit AS doc_id",
            "transform(bitmaps, each -> getbit(each, bit) = 1) AS satisfied",
        )
        .filter("array_contains(satisfied, true)")
    )


def _evaluate_query(query: Query | str) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.col("postings")[query], F.lit(0))
    bitmaps = map(_evaluate_query, query.parts)
    return reduce(
        lambda left, right: (
            left.bitwiseAND(right) if query.every else left.bitwiseOR(right)
        ),
        bitmaps,
    )
