"""Main text extraction from HTML using maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Each page is tokenised into words and tags. Naive Bayes weights learned from labelled pages give words positive
scores and tags negative scores, and a linear scan finds the contiguous subsequence with the highest sum.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import groupby
from math import log
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import markup
from tillroll.llm.texts import map_texts, sanitise_text

MAX_TRAINING_PAGES = 2000

# HTML tags grouped by token kind. Unlisted tags default to "inline".
_TAGS_BY_KIND = {
    "title": "h1",
    "paragraph": "p h2 h3 h4 h5 h6 blockquote pre figure figcaption address hr summary",
    "list": "ul ol li dl dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "container": "div section center details hgroup fieldset",
    "frame": "html head body main article header footer nav aside form menu dialog",
    "link": "a",
}
_KIND_BY_TAG = {
    name: kind for kind, names in _TAGS_BY_KIND.items() for name in names.split()
}
_WORD_KINDS = ("word", "link word")
# Any tag is reclassified as "menu" if it contains or borders a block that is mostly links.
_KINDS = (*_WORD_KINDS, *_TAGS_BY_KIND, "inline", "menu")
_BLOCK_KINDS = frozenset(_TAGS_BY_KIND) - {"link"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags and class, id or role keywords that mark boilerplate, whose text is never part of an article.
_BOILERPLATE_TAGS = frozenset(
    "nav footer aside form menu dialog button select noscript template svg iframe".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<!\S)(?!(?:has|with|no|tag|category)[-_])(?:\S*[-_])?(?:ad|advert|advertisement|sponsor|sponsored|promo|banner"
    r"|cookie|consent|notice|alert|popup|modal|newsletter|subscribe|nav|navbar|navigation|menu|breadcrumb|masthead"
    r"|topbar|side|sidebar|complementary|widget|related|share|social|foot|footer|contentinfo|copyright"
    r"|comment|reply|replies)s?(?![a-z])"
)
_PAGE_HEADER_PATTERN = re.compile(
    r"(?<!\S)(?:(?:site|page|top|main)[-_]?)?head(?:er)?(?!\S)"
)
# Some sites wrap the whole article in a form, or in an element named after adjacent boilerplate such as a sidebar.
_WRAPPER_NAME_PATTERN = re.compile("form|side|widget|comment|menu|nav|foot")
_MIN_WRAPPED_WORDS = 25
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
# A higher priority is a stronger signal that the element contains the main content.
_LANDMARK_PRIORITY = {"main": 1, "article": 2}

# Additive smoothing for per-class feature frequencies, and the minimum magnitude of a weight.
_SMOOTHING = 0.002
_MIN_WEIGHT = 0.001
# The best untrained scores reported in the paper.
_DEFAULT_WEIGHTS = dict.fromkeys(_WORD_KINDS, 1.0) | dict.fromkeys(
    ("container", "frame", "menu"), -3.25
)

Weights = Mapping[tuple[str, str], float]


class _Landmark(NamedTuple):
    sureness: int = 0
    position: int = 0


class _Element(NamedTuple):
    """An open HTML element. `furniture` is the marker that flags it or an ancestor as boilerplate."""

    name: str
    position: int = -1
    parent: "_Element | None" = None
    landmark: _Landmark = _Landmark()
    furniture: str = ""
    link: bool = False


class _Token(NamedTuple):
    """A tag or a run of `count` words. `text` is empty for boilerplate."""

    position: int
    kind: str
    element: _Element
    count: int
    text: str


def label_by_landmarks(
    pages_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Automatically label the content region of pages that have exactly one article or main element.

    Samples up to `max_pages` pages by hash and returns their `html`, `content_start` and `content_end`.
    """
    fraction = min(1.0, 2 * max_pages / max(pages_df.count(), 1))
    hashed_df = pages_df.select(
        sanitise_text("html"),
        F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 53)).alias("lot"),
    )
    sample_df = (
        hashed_df.filter(F.col("lot") < fraction * (1 << 53))
        .orderBy("lot", "text")
        .limit(max_pages)
    )
    region_schema = "region struct<content_start: int, content_end: int>"
    labelled_df = map_texts(
        sample_df.select("text", F.col("text").alias("html")),
        region_schema,
        _find_landmark_region,
    )
    return labelled_df.select("html", "region.*").dropna()


def learn_weights(labelled_df: DataFrame) -> Weights:
    """Learn a weight per token kind and region from pages whose content is `html[content_start:content_end]`.

    A token's region is "inside" or "outside" the page's landmarks, or "unmarked" if the page has none. Rows with
    nulls are ignored. With no labelled pages, words score 1 and menu and container tags score -3.25.
    """
    pages_df = labelled_df.select(
        sanitise_text("html"), "content_start", "content_end"
    ).dropna()
    schema = (
        "tokens array<struct<position: int, kind: string, place: string, count: int>>"
    )
    tokens_df = map_texts(pages_df, schema, _extract_features).select(
        "content_start", "content_end", F.inline("tokens")
    )
    in_content = F.col("position").between(
        F.col("content_start"), F.col("content_end") - 1
    )
    counts, totals = Counter(), Counter()
    for label, kind, region, count in (
        tokens_df.groupBy(in_content, "kind", "place").sum("count").collect()
    ):
        counts.update({(label, kind): count, (label, region): count})
        totals[label] += count

    def log_likelihood_ratio(feature: str) -> float:
        p_content, p_other = (
            counts[label, feature] / max(totals[label], 1) + _SMOOTHING
            for label in (True, False)
        )
        return 0.0 if feature == "unmarked" else log(p_content / p_other)

    def compute_weight(kind: str, region: str) -> float:
        if not totals[True]:
            return _DEFAULT_WEIGHTS.get(kind, -_MIN_WEIGHT)
        log_odds = log_likelihood_ratio(kind) + log_likelihood_ratio(region)
        return (
            max(log_odds, _MIN_WEIGHT)
            if kind in _WORD_KINDS
            else min(log_odds, -_MIN_WEIGHT)
        )

    return {
        (kind, region): compute_weight(kind, region)
        for kind in _KINDS
        for region in ("inside", "outside", "unmarked")
    }


def extract_main_text(
    pages_df: DataFrame, weights: Weights, keep_cols: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return `keep_cols` and the `text` of each page's highest-scoring subsequence, expanded to block boundaries.

    Whitespace within a block is collapsed, blocks are separated by a blank line, and boilerplate is removed. Null,
    empty or wordless `html` produces an empty string. Pages are not truncated, and ties go to the first subsequence.
    Rows are processed independently, so nulls and duplicates are preserved. Other columns are ignored.
    """
    texts_df = map_texts(
        pages_df.select(*keep_cols, sanitise_text("html")),
        "main string",
        lambda page: extract_page_text(page, weights),
    )
    return texts_df.toDF(*keep_cols, "text")


def extract_page_text(page: str, weights: Weights) -> str:
    """Extract the main text from a single HTML page."""
    tokens = _parse_page(page)
    start, end = find_max_subarray(
        [
            (
                weights[kind, region] * token.count
                if token.text or kind not in _WORD_KINDS
                else 0.0
            )
            for token, kind, region in zip(
                tokens, _classify_token_kinds(tokens), _classify_token_regions(tokens)
            )
        ]
    )
    if start == end:
        return ""
    while start > 0 and tokens[start - 1].kind not in _BLOCK_KINDS:
        start -= 1
    while end < len(tokens) and tokens[end].kind not in _BLOCK_KINDS:
        end += 1
    runs = groupby(tokens[start:end], lambda token: token.kind in _BLOCK_KINDS)
    blocks = (
        "".join(markup.unescape(token.text) for token in run).split()
        for is_break, run in runs
        if not is_break
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the half-open bounds of the first maximum-sum subarray, or (0, 0) if no score is positive."""
    max_sum = 0.0
    bounds = (0, 0)
    running_sum = 0.0
    start = 0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, index
        running_sum += score
        if running_sum > max_sum:
            max_sum, bounds = running_sum, (start, index + 1)
    return bounds


def _find_landmark_region(page: str) -> tuple[int, int] | None:
    tokens = _parse_page(page)
    runs = groupby(zip(tokens, _classify_token_regions(tokens)), lambda pair: pair[1])
    inside_runs = [
        [token.position for token, _ in run]
        for region, run in runs
        if region == "inside"
    ]
    return (
        (inside_runs[0][0], inside_runs[0][-1] + 1) if len(inside_runs) == 1 else None
    )


def _extract_features(page: str) -> list[tuple[int, str, str, int]]:
    tokens = _parse_page(page)
    classified_tokens = zip(
        tokens, _classify_token_kinds(tokens), _classify_token_regions(tokens)
    )
    return [
        (token.position, kind, region, token.count)
        for token, kind, region in classified_tokens
    ]


def _classify_token_kinds(tokens: Sequence[_Token]) -> list[str]:
    """Return each token's kind, using link density to distinguish menu tags from lists and links in prose."""
    kinds = [token.kind for token in tokens]
    start = 0
    n_words = 0
    n_link_words = 0
    after_menu = False
    for end, token in enumerate([*tokens, _Token(0, "frame", _Element(""), 1, "")]):
        if token.kind in _WORD_KINDS:
            n_words = n_words + token.count
            n_link_words = n_link_words + token.count * (token.kind == "link word")
        elif n_words and token.kind in _BLOCK_KINDS:
            is_menu = 2 * n_link_words > n_words
            for index in range(start, end) if is_menu or after_menu else ():
                if kinds[index] in _BLOCK_KINDS or (
                    is_menu and kinds[index] not in _WORD_KINDS
                ):
                    kinds[index] = "menu"
            start = end
            n_words = 0
            n_link_words = 0
            after_menu = is_menu
    return kinds


def _classify_token_regions(tokens: Sequence[_Token]) -> list[str]:
    """Classify each token as inside or outside the highest-priority landmarks that contain text.

    If any of those landmarks has a title, the untitled ones are treated as teasers and count as outside. If no
    landmark contains text, every token is "unmarked".
    """
    landmarks = {
        token.element.landmark
        for token in tokens
        if token.kind == "word" and token.count and token.text
    }
    max_priority = max(landmarks, default=_Landmark()).sureness
    if not max_priority:
        return ["unmarked"] * len(tokens)
    selected = {landmark for landmark in landmarks if landmark.sureness == max_priority}
    selected = (
        selected & {token.element.landmark for token in tokens if token.kind == "title"}
        or selected
    )
    return [
        "inside" if token.element.landmark in selected else "outside"
        for token in tokens
    ]


def _parse_page(page: str) -> list[_Token]:
    """Tokenise a page, with a second pass if its article is inside elements misclassified as boilerplate."""
    tokens = list(_tokenise_page(page))
    return (
        list(_tokenise_page(page, wrapper_positions))
        if (wrapper_positions := _find_content_wrappers(tokens))
        else tokens
    )


def _find_content_wrappers(tokens: Sequence[_Token]) -> set[int]:
    """Return the start positions of the elements enclosing a title that was flagged as boilerplate.

    Applies only if most words share the title's boilerplate marker and no article was found outside boilerplate.
    """
    word_counts, titles = Counter(), {}
    for token in tokens:
        if token.kind == "word":
            if (
                token.count
                and token.text
                and token.element.landmark.sureness == _LANDMARK_PRIORITY["article"]
            ):
                return set()
            word_counts[token.element.furniture] += token.count
        elif token.kind == "title":
            titles.setdefault(token.element.furniture, token.element)
    marker = max(word_counts, key=word_counts.get, default="")
    is_article = (
        word_counts[marker] >= _MIN_WRAPPED_WORDS
        and 2 * word_counts[marker] > word_counts.total()
        and "" not in titles
    )
    element = (
        titles.get(marker)
        if is_article and _WRAPPER_NAME_PATTERN.search(marker)
        else None
    )
    positions = set()
    while element:
        if element.name == "form" or element.name not in _BOILERPLATE_TAGS:
            positions.add(element.position)
        element = element.parent
    return positions


def _tokenise_page(
    page: str, wrapper_positions: Collection[int] = ()
) -> Iterator[_Token]:
    """Yield tokens while tracking the stack of open elements. An end tag also closes any unclosed descendants."""
    stack, open_counts = [_Element("")], Counter()

    def close_element(name: str) -> _Element:
        while (element := stack.pop()).name != name:
            open_counts[element.name] -= 1
        open_counts[name] -= 1
        return element

    for position, tag, source in markup.tokenise_html(page):
        name, current = tag.lstrip("/"), stack[-1]
        if not tag:
            text = "" if current.furniture else source
            yield _Token(
                position,
                "link word" if current.link else "word",
                current,
                len(source.split()),
                text,
            )
            continue
        kind = _KIND_BY_TAG.get(name, "inline")
        if name != tag:
            current = close_element(name) if open_counts[name] else current
        else:
            if kind in _BLOCK_KINDS and open_counts["p"]:
                close_element("p")
            if name == stack[-1].name and name in ("li", "dt", "dd", "td", "th", "a"):
                close_element(name)
            if name not in _VOID_TAGS and not (
                kind == "inline" and source.endswith("/")
            ):
                stack.append(
                    _open(
                        name, source, position, stack[-1], position in wrapper_positions
                    )
                )
                open_counts[name] += 1
            current = stack[-1]
        yield _Token(position, kind, current, 1, " " if name == "br" else "")


def _open(
    name: str, source: str, position: int, parent: _Element, is_wrapper: bool
) -> _Element:
    """Build the element for a start tag, deriving its state from its attributes and parent."""
    attrs = markup.parse_attributes(source) if source and not parent.furniture else {}
    priority = _LANDMARK_PRIORITY.get(name) or _LANDMARK_PRIORITY.get(
        attrs.get("role"), 0
    )
    boilerplate_marker = (
        ""
        if name == "main" or (priority and parent.furniture == "form")
        else parent.furniture
    )
    if name not in ("html", "body", "main") and not is_wrapper:
        boilerplate_marker = boilerplate_marker or _furniture_name(
            name, attrs, parent.landmark.sureness > 0
        )
    is_landmark = (
        priority >= max(parent.landmark.sureness, 1) and not boilerplate_marker
    )
    landmark = _Landmark(priority, position) if is_landmark else parent.landmark
    return _Element(
        name, position, parent, landmark, boilerplate_marker, parent.link or name == "a"
    )


def _furniture_name(name: str, attrs: Mapping[str, str], in_landmark: bool) -> str:
    """Return the marker that flags an element as boilerplate, or an empty string if there is none."""
    if name in _BOILERPLATE_TAGS or (name == "header" and not in_landmark):
        return name
    if not attrs:
        return ""
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return "hidden"
    identifiers = _CAMEL_CASE_BOUNDARY.sub(
        "-", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    ).lower()
    match = _BOILERPLATE_NAME_PATTERN.search(identifiers) or (
        not in_landmark and _PAGE_HEADER_PATTERN.search(identifiers)
    )
    return match[0] if match else ""
