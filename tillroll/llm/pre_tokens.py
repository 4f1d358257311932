"""Splits text into pre-tokens at exactly the same boundaries as tiktoken.

The `regex` package may support a newer Unicode version than tiktoken, so it can classify a character as a letter or
digit that tiktoken treats as a symbol. For such text, the pattern is matched against a copy with those characters
replaced by a placeholder symbol, and the match offsets are applied to the original.
"""

import re
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import regex
import tiktoken

_PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"
_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"


class PreTokeniser:
    """Splits text into pre-tokens using a regex pattern."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._symbols = dict.fromkeys(
            map(ord, _find_unsupported_characters()), _PLACEHOLDER_SYMBOL
        )
        # Fast path: most texts have no code point at or above the lowest unsupported one, so they need no copy.
        self._suspect = re.compile(
            f"[{chr(min(self._symbols, default=sys.maxunicode))}-{chr(sys.maxunicode)}]"
        )

    def split(self, text: str) -> list[str]:
        """Return all pre-tokens in the text."""
        return (
            self._pattern.findall(text)
            if self._as_seen(text) == text
            else list(self.one_by_one(text))
        )

    def one_by_one(self, text: str) -> Iterator[str]:
        """Lazily yield the same pre-tokens as `split`, for texts with too many to hold in memory."""
        return (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(self._as_seen(text))
        )

    def _as_seen(self, text: str) -> str:
        return (
            text
            if text.isascii() or not self._suspect.search(text)
            else text.translate(self._symbols)
        )


@cache
def _find_unsupported_characters() -> frozenset[str]:
    """Return the letters and digits that tiktoken does not recognise as such.

    Relies on tiktoken encoding only the characters that its pattern matches.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    alphanumerics = "".join(regex.findall(_LETTERS_AND_DIGITS, all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe",
        pat_str=_LETTERS_AND_DIGITS,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return frozenset(alphanumerics).difference(
        bytes(probe.encode_ordinary(alphanumerics)).decode()
    )
