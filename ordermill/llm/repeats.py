"""Exact substring deduplication: remove passages that occur in an earlier document, using a partitioned suffix sort.

Suffixes are partitioned by the anchors of :mod:`ordermill.llm.segments`, so equal suffixes land in the same task:

1. Anchors (about one per 14 bytes) are shuffled without their text to find those that occur in multiple documents.
2. The segments around shared anchors are extracted and shuffled by anchor. Hot anchors are split to limit skew.
3. Each bucket's suffixes are sorted, and equal neighbours produce verdicts that are shuffled back by document.

Records are packed into one binary value per bucket and input batch. The bucket count scales with the corpus size,
and a task holds one bucket in memory at a time.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ordermill.llm.arrays import mark_run_starts, find_runs
from ordermill.llm.segments import (
    ANCHOR_DTYPE,
    VERDICT_DTYPE,
    SegmentMatcher,
    has_multiple_documents,
)
from ordermill.llm.spans import find_gaps, let
from ordermill.llm.texts import Texts, split_batches
from ordermill.session import preferring, task_slots
from ordermill.sources.scratch import materialize

MIN_LENGTH = 50
BYTES_PER_BUCKET = 8 << 20
TASKS_PER_SLOT = 32
# An anchor seen this often in one batch is assumed to be shared, and only its count is shuffled to its bucket.
HOT_ANCHOR_THRESHOLD = 16
CROWD = 4096
# Split at most this many of the hottest anchors. No remaining anchor can then hold a millionth of all segments.
MAX_HOT_ANCHORS = 1 << 20

_PACKED_SCHEMA = "bucket int, records binary"
_SPANS_SCHEMA = "doc_id long, spans array<struct<start: long, end: long>>"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, **size_options: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``spans`` from :func:`find_repeated_spans`, and ``kept`` bytes.

    ``kept`` is binary because a span can end inside a character. Null text is treated as empty, and rows with a null
    ``doc_id`` keep all their bytes. Duplicate rows each get their document's result. Empty input returns no rows.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS bytes"
    )
    with_spans = texts.join(
        find_repeated_spans(docs, min_length, **size_options), "doc_id", "left"
    )
    spans = F.coalesce("spans", F.array())

    def concat_gaps(data: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            return F.substring(
                data,
                gap["start"].cast("int") + 1,
                (gap["end"] - gap["start"]).cast("int"),
            )

        return F.array_join(
            F.transform(find_gaps(spans, F.length(data)), extract_gap).cast(
                "array<string>"
            ),
            "",
        ).cast("binary")

    n_bytes = F.length("bytes").cast("long").alias("n_bytes")
    return with_spans.select(
        "doc_id",
        n_bytes,
        spans.alias("spans"),
        let(F.col("bytes"), concat_gaps).alias("kept"),
    )


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bytes_per_bucket: int = BYTES_PER_BUCKET,
    crowd: int = CROWD,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (UTF-8 byte offsets, ``end`` exclusive) for each document with bytes to remove.

    A byte is removed if it lies within ``min_length`` consecutive bytes that also occur in a document with a smaller
    id. Repeats within one document and rows with a null ``doc_id`` are ignored. Rows that share a ``doc_id`` are
    deduplicated, keeping the longest text. Anchors with more than ``crowd`` segments are considered hot.
    """
    spark = docs.sparkSession
    matcher = SegmentMatcher(min_length)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    texts = texts.filter(f"doc_id IS NOT NULL AND octet_length(text) >= {min_length}")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = _next_prime(total_bytes // bytes_per_bucket + task_slots(spark))
    with preferring(spark, _SHUFFLE_CLEANUP_CONF):
        shared_anchors = materialize(
            _find_shared_anchors(texts, matcher, num_buckets, crowd)
        )
        verdicts = materialize(
            _compare_segments(
                _extract_segments(texts, shared_anchors, matcher, num_buckets),
                matcher,
                num_buckets,
            )
        )

    def to_spans(table: pa.Table) -> pa.Table:
        doc_ids, starts, ends = matcher.covered(_unpack_records(table, VERDICT_DTYPE))
        offsets = np.flatnonzero(mark_run_starts(doc_ids))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return pa.table(
            {
                "doc_id": doc_ids[offsets],
                "spans": pa.ListArray.from_arrays([*offsets, len(doc_ids)], spans),
            }
        )

    return _group_by_bucket(verdicts, num_buckets).applyInArrow(to_spans, _SPANS_SCHEMA)


def _next_prime(minimum: int) -> int:
    """Return the smallest odd prime >= ``minimum``. A prime modulus avoids bucket skew when ids have a fixed stride."""
    return next(
        n
        for n in count(max(minimum, 3))
        if all(n % factor for factor in range(2, math.isqrt(n) + 1))
    )


def _group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    num_partitions = min(num_buckets, TASKS_PER_SLOT * task_slots(df.sparkSession))
    return df.repartitionById(num_partitions, "bucket").groupBy("bucket")


def _pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.Table:
    """Pack records into one compressed row per bucket. Spark's shuffle codec gains little on such short records."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    (starts, sizes), records = find_runs(
        mark_run_starts(bucket_ids[order])
    ), records.take(order)
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(records[start : start + size].view(np.uint8))
        for start, size in zip(starts, sizes)
    ]
    return pa.table(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    frames = Texts.of(table["records"].combine_chunks()).data
    return np.frombuffer(
        zstandard.ZstdDecompressor()
        .stream_reader(frames, read_across_frames=True)
        .readall(),
        dtype,
    )


def _concat_records(parts: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.uint8), *(part.view(np.uint8) for part in parts)]
    ).view(dtype)


def _find_shared_anchors(
    texts: DataFrame, matcher: SegmentMatcher, num_buckets: int, crowd: int
) -> DataFrame:
    """Return shared anchor locations packed by document bucket, plus an ``anchor``, ``size`` row per hot anchor."""

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BYTES_PER_BUCKET):
            locations, anchors = zip(
                *matcher.anchors(Texts.of(batch["text"]), batch["doc_id"].to_numpy())
            )
            locations = _concat_records(locations, ANCHOR_DTYPE)
            anchors = np.concatenate(anchors)
            hash_bins = locations["anchor"] >> 12
            locations["known_shared"] = is_frequent = (
                np.bincount(hash_bins)[hash_bins] >= HOT_ANCHOR_THRESHOLD
            )
            # A count record has zero windows and stores the count in its start field.
            frequent_anchors, counts = np.unique(
                anchors[is_frequent], return_counts=True
            )
            count_records = np.zeros(len(frequent_anchors), ANCHOR_DTYPE)
            (
                count_records["anchor"],
                count_records["start"],
                count_records["known_shared"],
            ) = (frequent_anchors >> 32, counts, True)
            bucket_ids = (
                np.where(
                    is_frequent,
                    locations["doc"] + locations["start"],
                    anchors.view(np.int64),
                )
                % num_buckets
            )
            yield from _pack_records(locations, bucket_ids).to_batches()
            yield from _pack_records(
                count_records, frequent_anchors.view(np.int64) % num_buckets
            ).to_batches()

    def filter_shared(table: pa.Table) -> pa.Table:
        records = _unpack_records(table, ANCHOR_DTYPE)
        records = records.take(np.argsort(records["anchor"]))
        starts, sizes = find_runs(mark_run_starts(records["anchor"]))
        is_shared = has_multiple_documents(
            records["doc"], starts
        ) | np.logical_or.reduceat(records["known_shared"], starts)
        shared = records.compress(
            np.repeat(is_shared, sizes) & (records["windows"] > 0)
        )
        totals = np.add.reduceat(
            np.where(records["windows"] > 0, 1, records["start"]),
            starts,
            dtype=np.int64,
        )
        hot_anchors = {
            "anchor": records["anchor"][starts[totals > crowd]].astype(np.int64),
            "size": totals[totals > crowd],
        }
        return pa.concat_tables(
            [_pack_records(shared, shared["doc"] % num_buckets), pa.table(hot_anchors)],
            promote_options="default",
        )

    packed_anchors = texts.mapInArrow(emit_anchors, _PACKED_SCHEMA)
    return _group_by_bucket(packed_anchors, num_buckets).applyInArrow(
        filter_shared, f"{_PACKED_SCHEMA}, anchor long, size long"
    )


def _extract_segments(
    texts: DataFrame,
    shared_anchors: DataFrame,
    matcher: SegmentMatcher,
    num_buckets: int,
) -> DataFrame:
    """Return segments packed by anchor bucket, and early verdicts keyed by the bitwise NOT of their document bucket."""
    hot_anchors = (
        shared_anchors.filter("size IS NOT NULL")
        .select("anchor", "size")
        .orderBy(F.desc("size"))
        .limit(MAX_HOT_ANCHORS)
    )
    hot_anchors_bc = texts.sparkSession.sparkContext.broadcast(
        hot_anchors.toArrow()["anchor"].to_numpy().astype(np.uint32)
    )

    def extract_bucket(docs: pa.Table, locations: pa.Table) -> pa.Table:
        doc_ids = docs["doc_id"].to_numpy()
        lengths = docs["length"].to_numpy()
        order = np.lexsort((-lengths, doc_ids))
        order = order[mark_run_starts(doc_ids[order])]
        sorted_texts = Texts.of(docs["text"].take(order).combine_chunks())
        parts = list(
            matcher.cut(
                sorted_texts,
                doc_ids[order],
                _unpack_records(locations, ANCHOR_DTYPE),
                hot_anchors_bc.value,
            )
        )
        segments = _concat_records((part for part, _ in parts), matcher.dtype)
        verdicts = _concat_records((part for _, part in parts), VERDICT_DTYPE)
        packed_verdicts = _pack_records(verdicts, verdicts["doc"] % num_buckets)
        packed_verdicts = packed_verdicts.set_column(
            0, "bucket", pa.array(~packed_verdicts["bucket"].to_numpy())
        )
        return pa.concat_tables(
            [_pack_records(segments, segments["anchor"] % num_buckets), packed_verdicts]
        )

    bucketed_texts = texts.selectExpr(
        "*",
        "octet_length(text) AS length",
        f"int(pmod(doc_id, {num_buckets})) AS bucket",
    )
    locations = shared_anchors.filter("bucket IS NOT NULL").select("bucket", "records")
    return (
        _group_by_bucket(bucketed_texts, num_buckets)
        .cogroup(_group_by_bucket(locations, num_buckets))
        .applyInArrow(extract_bucket, _PACKED_SCHEMA)
    )


def _compare_segments(
    packed: DataFrame, matcher: SegmentMatcher, num_buckets: int
) -> DataFrame:
    """Compare the segments in each anchor bucket and return all verdicts, packed by document bucket."""

    def compare_bucket(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            verdicts = _unpack_records(table, VERDICT_DTYPE)
        else:
            verdicts = _concat_records(
                matcher.judge(_unpack_records(table, matcher.dtype)), VERDICT_DTYPE
            )
        return _pack_records(verdicts, verdicts["doc"] % num_buckets)

    return _group_by_bucket(packed, num_buckets).applyInArrow(
        compare_bucket, _PACKED_SCHEMA
    )
