"""A lenient HTML tokeniser that splits markup into tags and text, even when it is malformed."""

import html
import re
from collections.abc import Iterator

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<code>script|style|title|textarea)(?=[\s/>]) .*? (?:</(?P=code)(?=[\s/>])[^>]*>?|\Z)
           | (?P<name>/?[a-z][^\s/>]*) (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Capture at most eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def tokenise_html(page: str) -> Iterator[tuple[int, str, str]]:
    """Yield (position, lowercase name, raw attributes) for each tag and (position, "", raw text) for each text node.

    End tag names start with a slash. Comments, declarations, scripts, styles, titles and textareas are skipped.
    """
    position = 0
    for match in _MARKUP_PATTERN.finditer(page):
        start, end = match.span()
        if start > position:
            yield position, "", page[position:start]
        if name := match["name"]:
            yield start, name.lower(), match["attributes"]
        position = end
    if position < len(page):
        yield position, "", page[position:]


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    return {
        name.lower(): unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


def unescape(source: str) -> str:
    """Decode HTML character references."""
    return html.unescape(
        _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", source) if "&#" in source else source
    )
