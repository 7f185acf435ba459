"""Helpers for the text spans that scanners detect, using only built-in Spark functions.

A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``base`` flag. The flag marks spans
matched by the fixed base patterns, which do not change when a model is retrained or a rule is added.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, base: boolean>>"
MASK = "[REDACTED]"


def let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_gaps(spans: Column, length: Column) -> Column:
    """Return the ``start`` and ``end`` of each gap before, between or after the spans. Spans may overlap."""
    starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    ends = F.concat(F.sort_array(spans["start"]), F.array(length))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap["start"] <= gap["end"])


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each span, or group of overlapping spans, in ``text`` with a single ``mask``."""

    def concat_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            start = (4 * gap["start"] + 1).cast("int")
            length = (4 * (gap["end"] - gap["start"])).cast("int")
            return F.decode(
                F.concat(
                    F.lit(b"\x00\x00\xfe\xff"), F.substring(utf32_bytes, start, length)
                ),
                "UTF-32",
            )

        return F.array_join(
            F.transform(
                find_gaps(spans, (F.length(utf32_bytes) / 4).cast("long")), extract_gap
            ),
            mask,
        )

    # UTF-32 is fixed-width, so a gap is located in constant time; UTF-8 would need a scan from the start.
    return F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), concat_gaps)
    ).otherwise(text)


def summarise_spans(doc_spans: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each row's ``doc_id``, base span counts by kind, a digest of the base spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return doc_spans.select(
        "doc_id",
        *map(count_kind, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
