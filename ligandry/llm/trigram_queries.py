"""Derive the trigrams a text must contain to match a regular expression (Cox 2012).

A query is a trigram, or an AND or OR of subqueries. It is a necessary but not sufficient condition:
unsupported constructs add no constraint. Trigrams are taken from folded text, in which ASCII
letters are lowercased and the remaining non-ASCII characters are replaced with ``OTHER_CHAR``.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

OTHER_CHAR = "?"

# A subpattern with more expansions than this is treated as matching anything.
_MAX_EXPANSIONS = 32

_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)

# Java and Python parse these differently: nested classes, some escapes, flags other than i, m and s.
_UNSUPPORTED_SYNTAX = re.compile(r"\[[^\]]*(\[|&&)|\\[v0-9]|\(\?[ims-]*[^ims:)=!<>-]")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset


type Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a Java regex, or return ``MATCH_ALL`` if it has no required trigrams."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _sequence_query(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _conjuncts(query: Query) -> frozenset:
    return query.parts if isinstance(query, AllOf) else frozenset([query])


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(*map(_conjuncts, queries))
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping alternatives subsumed by a less restrictive one."""
    unique = set(queries)
    parts = frozenset(
        q for q in unique if not any(_conjuncts(o) < _conjuncts(q) for o in unique)
    )
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _query_from_expansions(expansions: set[str]) -> Query:
    return _any_of(_all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in expansions)


def _sequence_query(items: Iterable) -> Query:
    """Build a query requiring the trigrams of each run of items within the expansion limit."""
    required, run = [], {""}
    for item in items:
        expansions = _expand_item(item)
        if extended_run := _concat_expansions(run, expansions):
            run = extended_run
            continue
        required += [_query_from_expansions(run), _inner_query(item)]
        run = (
            _concat_expansions({text[-2:] for text in run}, expansions)
            or expansions
            or {""}
        )
    return _all_of([*required, _query_from_expansions(run)])


def _inner_query(item: tuple) -> Query:
    op, args = item
    if op is syntax.BRANCH:
        return _any_of(map(_sequence_query, args[1]))
    if op is syntax.SUBPATTERN or op in _REPEAT_OPS and args[0] > 0:
        return _sequence_query(args[-1])
    return MATCH_ALL


def _expand_item(item: tuple) -> set[str] | None:
    """Return every folded string the item can match, or None if there are too many."""
    op, args = item
    if op is syntax.LITERAL:
        return {chr(args).lower() if args < 128 else OTHER_CHAR}
    if op is syntax.RANGE and args[1] - args[0] < _MAX_EXPANSIONS:
        return _union_expansions(
            _expand_item((syntax.LITERAL, c)) for c in range(args[0], args[1] + 1)
        )
    if op is syntax.IN:
        return _union_expansions(map(_expand_item, args))
    if op is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, args[1]))
    if op is syntax.SUBPATTERN:
        return _expand_sequence(args[-1])
    if op in _REPEAT_OPS and args[1] <= _MAX_EXPANSIONS:
        min_count, max_count, body = args
        return _union_expansions(
            _expand_sequence([*body] * n) for n in range(min_count, max_count + 1)
        )
    return {""} if op in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None


def _expand_sequence(items: Iterable) -> set[str] | None:
    expansions = {""}
    for item in items:
        expansions = _concat_expansions(expansions, _expand_item(item))
    return expansions


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= _MAX_EXPANSIONS:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    if (
        None in alternatives
        or len(expansions := set().union(*alternatives)) > _MAX_EXPANSIONS
    ):
        return None
    return expansions
