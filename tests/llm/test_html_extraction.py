"""Test main text extraction on sample pages, pages without semantic markup, and malformed HTML."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import to_multiset, create_pages_df, create_test_df
from tillroll.llm import queries
from tillroll.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    label_by_landmarks,
    learn_weights,
    extract_page_text,
)

PROSE = " ".join(["the quick brown fox jumps over the lazy dog"] * 4)


@pytest.fixture(scope="module")
def sample_pages(spark, sample_dir):
    return queries.read(spark, sample_dir, "pages")


@pytest.fixture(scope="module")
def weights(sample_pages):
    return learn_weights(label_by_landmarks(sample_pages.filter("page_id % 2 = 0")))


def extract_expected_article(page):
    blocks = re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1])
    texts = (
        " ".join(html.unescape(re.sub("<br?>", "", block)).split()) for block in blocks
    )
    return "\n\n".join(filter(None, texts))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    bounds = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -5, 2]) == (0, 1)


def test_only_word_weights_are_positive(weights):
    assert all(
        (weight > 0) == kind.endswith("word") for (kind, _), weight in weights.items()
    )
    assert weights["menu", "unmarked"] < -1 < weights["paragraph", "unmarked"]


def test_learned_weights_reflect_training_labels(spark):
    page = f"<div><p>menu</p></div><ul><li>{PROSE}</li><li>{PROSE}</li></ul>"
    rows = [(page, page.index("<ul>"), len(page)), (None, 0, 5), (page, None, None)]
    learned_weights = learn_weights(
        create_test_df(spark, "html string, content_start int, content_end int", rows)
    )
    assert (
        learned_weights["paragraph", "unmarked"]
        < -1
        < learned_weights["list", "unmarked"]
    )


def test_extracts_article_from_every_sample_page(spark, sample_dir, sample_pages):
    expected = [
        (page.page_id, page.url, text := extract_expected_article(page.html), len(text))
        for page in sample_pages.collect()
    ]
    assert to_multiset(queries.main_texts(spark, sample_dir)) == to_multiset(expected)


def test_precision_and_recall_on_held_out_pages_without_semantic_markup(
    sample_pages, weights
):
    n_extracted, n_expected, n_matched = 0, 0, 0
    for page in sample_pages.filter("page_id % 2 = 1").collect():
        generic_html = re.sub(
            "<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page.html
        )
        extracted = Counter(extract_page_text(generic_html, weights).split())
        expected = Counter(extract_expected_article(page.html).split())
        n_extracted = n_extracted + extracted.total()
        n_expected = n_expected + expected.total()
        n_matched = n_matched + (extracted & expected).total()
    assert n_matched / n_expected > 0.995
    assert n_matched / n_extracted > 0.95


@pytest.mark.parametrize(
    "page, text",
    [
        (
            f"<ul><li><a>Home</a></ul><div><p>{PROSE}<p>End.</div><div><a>Imprint</a></div>",
            f"{PROSE}\n\nEnd.",
        ),
        (
            f"<div><p><a href='a>b'>Linked</a> st<i>ar</i>t {PROSE}<br>end</p></div>",
            f"Linked start {PROSE} end",
        ),
        (
            f"<div>{PROSE}</div><article><header><h1>Hi</h1></header><div><p>Short.</div></article>",
            "Hi\n\nShort.",
        ),
        (
            f"<article><p>One<p class=ad>Buy<p>Two<form>Mail</form><div id=comments><p>{PROSE}</div>",
            "One\n\nTwo",
        ),
        (
            "<body class='has-sidebar'><form><article><p>1 < 2 &amp;amp; &#x41;&eacute;</form>",
            "1 < 2 &amp; Aé",
        ),
        (
            "<SCRIPT>a = '</p>'</SCRIPT><!-- <p>no --><main>Yes <span hidden>no</span></main><!-- open",
            "Yes",
        ),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        (
            "<div><p>See <a>a</a> list:<ul><li>one<li>two</ul></div><ul><li><a>Top</a>",
            "See a list:\n\none\n\ntwo",
        ),
        (
            f"<main><article><h1>Hi</h1>Short.</article><article><p>{PROSE}</article></main>",
            "Hi\n\nShort.",
        ),
        (
            f"<div class=siteHeader>{PROSE}</div><div class=post-header>Hi</div><div id=cookieBar>{PROSE}</div>",
            "Hi",
        ),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav></div><a href='", ""),
    ],
    ids=range(12),
)
def test_extracts_main_text_across_layouts(weights, page, text):
    assert extract_page_text(page, weights) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=content-sidebar-wrap><article>{}</article><div class=sidebar>Also read</div></div>",
        "<article class='post comments-open'>{}<div class=comment><p>Well said</div></article>",
        "<form><div class=layout-with-menu><nav>Home</nav><div>{}</div><footer>Imprint</footer></div></form>",
        "<div class=widget>" * 30_000 + "{}",
    ],
    ids=range(4),
)
def test_keeps_article_inside_wrapper_with_boilerplate_class_name(weights, layout):
    assert (
        extract_page_text(layout.format(f"<h1>Hi</h1><p>{PROSE}</p>"), weights)
        == f"Hi\n\n{PROSE}"
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            f"<article>Short.</article><div id=comments><h1>Replies</h1><p>{PROSE}</div>",
            "Short.",
        ),
        (f"<h1>Hi</h1><div class=sidebar><h1>More</h1><p>{PROSE}</div>", "Hi"),
        (f"<div class=cookie-notice><h1>Cookies</h1><p>{PROSE}</div>", ""),
        (f"<footer><h1>Imprint</h1><p>{PROSE}</footer>", ""),
        ("<form><h1>Sign in</h1><p>Your name</form>", ""),
    ],
    ids=range(5),
)
def test_excludes_boilerplate_with_its_own_heading(weights, page, text):
    assert extract_page_text(page, weights) == text


def test_handles_edge_case_rows(spark, weights):
    long_page = "<article>" + "<div><p>word " * 30_000
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>a b"),
        (3, "u", "<p>c"),
        (3, "u", "<p>c"),
        (4, "u", long_page),
    ]
    texts = ["", "", "a b", "c", "c", "\n\n".join(["word"] * 30_000)]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert to_multiset(
        extract_main_text(create_pages_df(spark, rows), weights)
    ) == to_multiset(expected)


def test_empty_input_yields_default_weights(spark):
    default_weights = learn_weights(label_by_landmarks(create_pages_df(spark, [])))
    assert (
        extract_page_text(
            f"<p><a>Home</a><div><h1>Hi</h1><p>{PROSE}</div><div>Imprint</div>",
            default_weights,
        )
        == f"Hi\n\n{PROSE}"
    )
    assert (
        extract_main_text(create_pages_df(spark, []), default_weights).collect() == []
    )
