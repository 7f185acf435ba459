"""Conversion of a regular expression to a Boolean query over the trigrams that any matching text must contain.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). It allows false positives but no
false negatives. Trigrams consist of lowercased ASCII characters.
"""

import re
import warnings
from collections.abc import Iterable
from re import _parser
from typing import NamedTuple

MAX_EXACT_STRINGS = 16


class Query(NamedTuple):
    """Trigrams and subqueries, combined with AND if ``every`` is true and with OR otherwise."""

    every: bool
    parts: frozenset

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, str) else part.trigrams())
        }


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return the query for a Java regex, or ``MATCH_ALL`` if it needs no trigrams or Python parses it differently."""
    if re.search(r"\\[0v]|&&|\[[^]]*\[", pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _to_query(_analyze_sequence(_parser.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _combine_queries(require_all: bool, queries: Iterable[Query]) -> Query:
    queries = set(queries)
    if not require_all and MATCH_ALL in queries:
        return MATCH_ALL
    parts = (
        part
        for query in queries
        for part in (query.parts if query.every == require_all else [query])
    )
    return queries.pop() if len(queries) == 1 else Query(require_all, frozenset(parts))


def _to_query(known: set[str] | Query) -> Query:
    """Convert a subpattern's exact match strings to a query. If there were too many, ``known`` is already a query."""
    if isinstance(known, Query):
        return known
    trigram_sets = (
        frozenset(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in known
    )
    return _combine_queries(False, (Query(True, trigrams) for trigrams in trigram_sets))


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    conjuncts, exact_strings = [], {""}
    for opcode, value in nodes:
        node_result = _analyze_node(opcode.name, value)
        if isinstance(node_result, Query):
            conjuncts, exact_strings = [*conjuncts, exact_strings, node_result], {""}
        elif len(exact_strings) * len(node_result) > MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], node_result
        else:
            exact_strings = {
                left + right for left in exact_strings for right in node_result
            }
    return (
        _combine_queries(True, map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _combine_queries(False, map(_to_query, branches))


def _analyze_node(opcode: str, value) -> set[str] | Query:
    match opcode:
        case "LITERAL" if value < 0x80:
            return {chr(value).lower()}
        case "RANGE" if value[1] < 0x80:
            return {chr(code).lower() for code in range(value[0], value[1] + 1)}
        case "IN":
            return _analyze_alternation(
                [_analyze_node(member.name, argument) for member, argument in value]
            )
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case "SUBPATTERN":
            return _analyze_sequence(value[-1])
        case "ATOMIC_GROUP":
            return _analyze_sequence(value)
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, body = value
            if max_count <= 3:
                return _analyze_alternation(
                    [
                        _analyze_sequence([*body] * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _to_query(_analyze_sequence([*body] * min(min_count, 3)))
    return MATCH_ALL
