"""Derive the trigrams a text must contain to match a regular expression (Cox, 2012).

A query is a trigram, an ``AllOf`` or an ``AnyOf``. Queries apply to lowercased text and cover only
ASCII characters. Unsupported syntax adds no constraint, so a query has no false negatives.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

# Maximum size of a subpattern's exact set, the enumeration of all strings it can match.
MAX_EXACT_STRINGS = 12

# Flags and escapes that Python and the JVM both accept but interpret differently.
_UNSUPPORTED_SYNTAX = re.compile(r"\(\?[a-z]*[ux]|\\[v0-9]")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(q.parts if isinstance(q, AllOf) else [q] for q in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _as_query(known: set[str] | Query) -> Query:
    """Convert an exact set to a trigram query. An existing query is returned unchanged."""
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_char_class(members: Iterable[tuple]) -> set[str] | Query:
    codes = []
    for opcode, value in members:
        if opcode is syntax.LITERAL and value < 128:
            codes.append(value)
        elif opcode is syntax.RANGE and value[1] < 128:
            codes.extend(range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    exact_set = {chr(code).lower() for code in codes}
    return exact_set if len(exact_set) <= MAX_EXACT_STRINGS else MATCH_ALL


def _analyze_concatenation(parts: Iterable[set[str] | Query]) -> set[str] | Query:
    """Take the cross product of adjacent exact sets up to the size limit, and AND the results."""
    required, exact_set = [], {""}
    for part in parts:
        if not isinstance(part, set):
            required += [_as_query(exact_set), part]
            exact_set = {""}
            continue
        if len(exact_set) * len(part) > MAX_EXACT_STRINGS:
            required.append(_as_query(exact_set))
            suffixes = {text[-2:] for text in exact_set}
            exact_set = (
                suffixes if len(suffixes) * len(part) <= MAX_EXACT_STRINGS else {""}
            )
        exact_set = {left + right for left in exact_set for right in part}
    return _all_of([*required, _as_query(exact_set)]) if required else exact_set


def _analyze_alternation(parts: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(part, set) for part in parts):
        if len(exact_set := set().union(*parts)) <= MAX_EXACT_STRINGS:
            return exact_set
    return _any_of(map(_as_query, parts))


def _expand_repetition(
    min_count: int, max_count: int, part: set[str] | Query
) -> list[set[str] | Query]:
    if min_count == 0:
        return [_analyze_alternation([part, {""}]) if max_count == 1 else MATCH_ALL]
    if min_count == max_count <= 3:
        return [part] * min_count
    # The leading and trailing repetitions are adjacent to the surrounding pattern and may overlap.
    boundary_parts = [part] * min(min_count, 3)
    return [*boundary_parts, MATCH_ALL, *boundary_parts]


def _analyze(nodes: Iterable[tuple]) -> set[str] | Query:
    parts = []
    for opcode, value in nodes:
        if opcode is syntax.LITERAL:
            parts.append(_analyze_char_class([(opcode, value)]))
        elif opcode is syntax.IN:
            parts.append(_analyze_char_class(value))
        elif opcode is syntax.SUBPATTERN:
            parts.append(_analyze(value[-1]))
        elif opcode is syntax.BRANCH:
            parts.append(
                _analyze_alternation([_analyze(branch) for branch in value[1]])
            )
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            parts.extend(_expand_repetition(value[0], value[1], _analyze(value[2])))
        elif opcode not in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            parts.append(MATCH_ALL)
    return _analyze_concatenation(parts)


def build_trigram_query(pattern: str) -> Query:
    """Build a query that all matching texts satisfy, or ``MATCH_ALL`` if no trigram is required."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze(_parser.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )
