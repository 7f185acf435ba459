"""Secret scanning with a trigram index, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query. The index returns candidate documents, and only those
are verified against the pattern. A rule with no required trigrams is run on every document.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import trigram_index
from ordermill.llm.spans import MASK, SPANS_TYPE, let, mask_spans
from ordermill.llm.trigram_queries import MATCH_ALL, build_trigram_query
from ordermill.operators.joins import lookup_join, split_by_bloom_filter
from ordermill.sources.scratch import materialize

PREFIX_SUM_BLOCK_SIZE = 256


class SecretRule(NamedTuple):
    """A rule that reports leftmost non-overlapping matches of the Java regex ``pattern`` as secrets of one ``kind``.

    ``pattern`` must not match the empty string. A match that fails the ``accept`` regex is discarded, and its text
    is not searched again.
    """

    kind: str
    pattern: str
    accept: str = ""
    base: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        accept=r"""^[^:=]*+[:=] *+["']?+.{6}""",
        base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    SecretRule("hex", r"[0-9a-f]{24,}", base=True),
)

# The base rules plus rules for published key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{22,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [A-Za-z0-9._~+/=-]{20,}", accept="[0-9]"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def find(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start offset and then by rule order.

    ``index`` is a precomputed ``trigram_index.build`` of these documents; if omitted, the required postings are built.
    Null or empty text has no spans. Rows with a null ``doc_id`` are verified against every rule, and rows that share
    a ``doc_id`` each get their own spans. Empty input returns no rows.
    """
    return _with_spans(docs.select("doc_id", "text"), rules, index).select(
        "doc_id", "spans"
    )


def redact(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    mask: str = MASK,
) -> DataFrame:
    """Replace secrets detected by :func:`find` with ``mask``, keeping all rows and columns. Null text stays null."""
    redacted_row = F.col("row").withField(
        "text", mask_spans(F.col("row.text"), F.col("spans"), mask)
    )
    return _with_spans(docs, rules, index).select(F.inline(F.array(redacted_row)))


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    candidates = materialize(
        trigram_index.search(
            trigram_index.build(docs) if index is None else index, queries
        )
    )
    # Prefilter so that only possible candidates are shuffled for the join with the search results.
    possible_matches, non_matches = split_by_bloom_filter(
        docs.select("doc_id", F.struct("*").alias("row")), candidates.select("doc_id")
    )
    joined = lookup_join(possible_matches, candidates, ["doc_id"]).unionByName(
        non_matches, allowMissingColumns=True
    )
    text, rule_matches = F.col("row.text"), []
    for rule_index, (rule, query) in enumerate(zip(rules, queries)):
        should_scan = (
            F.lit(query == MATCH_ALL)
            | F.col("doc_id").isNull()
            | F.coalesce(F.col("satisfied")[rule_index], F.lit(False))
        )
        rule_matches.append(
            F.when(
                should_scan & text.rlike(rule.pattern),
                _find_rule_matches(text, rule, rule_index),
            )
        )
    sorted_matches = F.sort_array(F.flatten(F.array_compact(F.array(*rule_matches))))
    spans = F.transform(
        sorted_matches,
        lambda span: F.struct(span["kind"], span["start"], span["end"], span["base"]),
    )
    # Emit the spans through a generator so they are computed once, however often they are referenced.
    return joined.select(
        "doc_id", "row", F.explode(F.array(spans.cast(SPANS_TYPE))).alias("spans")
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the spans of a rule's accepted matches. End offsets are prefix sums of the gap and match lengths."""

    def to_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rank": rule_index,
            "end": end,
            "kind": rule.kind,
            "base": rule.base,
        }
        return F.when(
            match.rlike(rule.accept),
            F.struct(*(F.lit(field).alias(name) for name, field in fields.items())),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.array_compact(F.zip_with(matches, let(lengths, _prefix_sums), to_span))

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def _prefix_sums(steps: Column) -> Column:
    """Return the prefix sums of ``steps``. Each append copies its array, so summing in blocks keeps long inputs cheap."""

    def add_block(totals: Column, block_start: Column) -> Column:
        carry = F.array(F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0))).cast(
            "array<int>"
        )
        block_sums = F.aggregate(
            F.slice(steps, block_start, PREFIX_SUM_BLOCK_SIZE),
            carry,
            lambda acc, step: F.array_append(acc, F.element_at(acc, -1) + step),
        )
        return F.concat(totals, F.slice(block_sums, 2, PREFIX_SUM_BLOCK_SIZE))

    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(PREFIX_SUM_BLOCK_SIZE)
    )
    return F.aggregate(block_starts, F.array().cast("array<int>"), add_block)
