"""Extract the trigrams that a text must contain to match a regular expression (based on Cox, 2012).

A trigram is three UTF-8 bytes, with A-Z lower-cased, encoded as one integer.
"""

from collections.abc import Iterable
from re import _parser as syntax
from typing import NamedTuple

# A subpattern that can match more distinct strings than this is treated as a wildcard.
_MAX_EXACT_STRINGS = 12

_REPEAT_OPCODES = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")


class Query(NamedTuple):
    """A boolean query over `parts` (trigrams or subqueries): AND if `needs_all` is true, otherwise OR."""

    needs_all: bool
    parts: tuple["Query | int", ...]

    def trigrams(self) -> set[int]:
        """Return all trigrams in the query and its subqueries."""
        return set().union(
            *(
                part.trigrams() if isinstance(part, Query) else {part}
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every match of `pattern` satisfies, or `MATCH_ALL` if no trigram is required."""
    return _analyse_sequence(syntax.parse(pattern))[1]


def _analyse_sequence(nodes: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact strings a sequence matches (None if too many) and a query that its matches satisfy."""
    required, prefixes, is_exact = [], {""}, True
    for opcode, argument in nodes:
        strings, query = _analyse_node(opcode.name, argument)
        if strings is not None and len(prefixes) * len(strings) <= _MAX_EXACT_STRINGS:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in strings}
        else:
            required += [_query_from_strings(prefixes), query]
            prefixes, is_exact = strings or {""}, False
    return prefixes if is_exact else None, _and_query(
        [*required, _query_from_strings(prefixes)]
    )


def _analyse_node(opcode: str, argument) -> tuple[set[str] | None, Query]:
    if opcode == "LITERAL":
        return _expand_char_ranges([(argument, argument)]), MATCH_ALL
    if opcode == "IN" and all(
        kind.name in ("LITERAL", "RANGE") for kind, _ in argument
    ):
        return (
            _expand_char_ranges(
                [
                    value if kind.name == "RANGE" else (value, value)
                    for kind, value in argument
                ]
            ),
            MATCH_ALL,
        )
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}, MATCH_ALL
    if opcode in ("SUBPATTERN", "ATOMIC_GROUP"):
        return _analyse_sequence(argument[-1] if opcode == "SUBPATTERN" else argument)
    if opcode == "BRANCH":
        strings, queries = zip(*map(_analyse_sequence, argument[1]))
        return None if None in strings else set().union(*strings), _or_query(queries)
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = argument
        # More than three repetitions produce no new trigrams.
        strings, query = _analyse_sequence(list(body) * min(max(min_repeats, 1), 3))
        if min_repeats == 0:
            return strings | {""} if max_repeats == 1 and strings else None, MATCH_ALL
        return strings if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL


def _expand_char_ranges(ranges: list[tuple[int, int]]) -> set[str] | None:
    """Expand ranges to lower-case characters; None (wildcard) if too many or non-ASCII, which the index does not case-fold."""
    if any(last > 127 for _, last in ranges):
        return None
    chars = {
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    }
    return chars if len(chars) <= _MAX_EXACT_STRINGS else None


def _query_from_strings(strings: set[str]) -> Query:
    encoded = (string.encode() for string in sorted(strings))
    return _or_query(
        [
            _and_query([int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2)])
            for text in encoded
        ]
    )


def _and_query(parts: Iterable[Query | int]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _or_query(parts: Iterable[Query]) -> Query:
    return (
        MATCH_ALL if MATCH_ALL in parts else Query(False, tuple(dict.fromkeys(parts)))
    )
