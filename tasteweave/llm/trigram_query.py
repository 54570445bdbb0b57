"""Derive the trigrams that every match of a regex must contain (Cox, "Regular Expression Matching with a
Trigram Index", 2012). A query may produce false positives, which only cost time, but never false negatives.
"""

import re
from collections.abc import Iterable
from re import _parser as syntax
from typing import NamedTuple

_MAX_EXPANSIONS = 16
# Java parses nested and intersected character classes, "\v", octal escapes and comments differently from Python.
_UNSUPPORTED_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*x")


class TrigramQuery(NamedTuple):
    """A boolean AND ("&") or OR ("|") of trigrams and subqueries."""

    operator: str
    terms: frozenset

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                term.trigrams() if isinstance(term, TrigramQuery) else {term}
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery("&", frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query over lowercase ASCII trigrams that every text containing a match of `pattern` satisfies.

    Returns `MATCH_ALL` if no trigram is required or the pattern uses syntax not common to Java and Python.
    """
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    term_sets = (query.terms if query.operator == "&" else {query} for query in queries)
    return TrigramQuery("&", frozenset().union(*term_sets))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        TrigramQuery("|", alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


def _contains_any_query(expansions: set[str]) -> TrigramQuery:
    return _any_of(
        TrigramQuery("&", frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in expansions
    )


def _build_sequence_query(sequence: Iterable[tuple]) -> TrigramQuery:
    """Split a sequence into runs of at most `_MAX_EXPANSIONS` literal expansions and require one from each run."""
    required, current = [], {""}
    for element in _flatten_groups(sequence):
        expansions = _expand_element(element)
        if extended := _concat_expansions(current, expansions):
            current = extended
            continue
        required.append(_contains_any_query(current))
        current = (
            _concat_expansions({text[-2:] for text in current}, expansions)
            or expansions
            or {""}
        )
        match element:
            case syntax.BRANCH, (_, branches) if not expansions:
                required.append(_any_of(map(_build_sequence_query, branches)))
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
                min_repeats,
                _,
                body,
            ) if min_repeats:
                required.append(_build_sequence_query(body))
    return _all_of([*required, _contains_any_query(current)])


def _flatten_groups(sequence: Iterable[tuple]) -> Iterable[tuple]:
    for opcode, args in sequence:
        yield from (
            _flatten_groups(args[-1])
            if opcode is syntax.SUBPATTERN
            else [(opcode, args)]
        )


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= _MAX_EXPANSIONS:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    expansions = {""}
    for element in _flatten_groups(sequence):
        expansions = _concat_expansions(expansions, _expand_element(element))
    return expansions


def _expand_element(element: tuple) -> set[str] | None:
    """Return all strings an element can match, lowercased, or None if there are too many or any is non-ASCII."""
    match element:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
        case syntax.RANGE, (low, high) if high - low < _MAX_EXPANSIONS:
            alternatives = [
                _expand_element((syntax.LITERAL, code)) for code in range(low, high + 1)
            ]
        case syntax.IN, members:
            alternatives = [_expand_element(member) for member in members]
        case syntax.BRANCH, (_, branches):
            alternatives = [_expand_sequence(branch) for branch in branches]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (
            min_repeats,
            max_repeats,
            body,
        ) if (
            max_repeats <= _MAX_EXPANSIONS
        ):
            alternatives = [
                _expand_sequence(list(body) * n)
                for n in range(min_repeats, max_repeats + 1)
            ]
        case _:
            return None
    expansions = set().union(*alternatives) if all(alternatives) else set()
    return expansions if 0 < len(expansions) <= _MAX_EXPANSIONS else None
