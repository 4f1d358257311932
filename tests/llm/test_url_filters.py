"""Tests for URL rules and block propagation to aliases. All sites are fictional."""

from urllib.parse import urlsplit

from tests.llm.support import to_multiset, create_pages_df, create_test_df
from tests.support import get_executed_plan
from tillroll.llm import components, queries
from tillroll.llm.url_filters import ALLOW, BLOCK, UrlRule, apply_url_rules
from tillroll.sources.scratch import materialise


def make_canonical_link_html(url):
    return f'<head><LINK href="{url}" rel="Canonical"></head>'


def test_applies_rules_to_valid_and_malformed_urls(spark):
    cases = {
        "http://Shop.NET/a?b#c": ("shop.net", "/a", "net/", BLOCK),
        "https://www.example.net/en/1": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "https://myexample.net/en/1": ("myexample.net", "/en/1", "net/", BLOCK),
        "x://example.com/de/?u=http://a.org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        "http://example.com/DE/": ("example.com", "/DE/", None, ALLOW),
        "http://Ä.planet/\n": ("Ä.planet", "/\n", None, ALLOW),
        "http://a.org?/fr/": ("a.org", "", None, ALLOW),
        "http://me@shop.net:443": ("me@shop.net:443", "", None, BLOCK),
        "shop.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(None, url, None) for url in cases] + [(1, url, "") for url in cases] * 2
    verdicts_df = apply_url_rules(create_pages_df(spark, rows), queries.URL_RULES).drop(
        "blocked_alias"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (page_id, *cases[url]) for page_id, url, _ in rows
    )


def test_blocks_propagate_through_alias_chains_except_to_allowlisted_urls(spark):
    rows = [
        (
            1,
            "http://a.io/1#top",
            "x" * 500_000 + make_canonical_link_html("https://bad.net/x?a=1&amp;b=2"),
        ),
        (
            2,
            "http://a.io/dir/2",
            '<meta content="0; URL=\'../1\'" http-equiv="Refresh">',
        ),
        (
            3,
            "http://good.org/fr/3",
            '<base href="//a.io/dir/">' + make_canonical_link_html("2"),
        ),
        (4, "https://short.io/4", None),
        (
            5,
            "http://b.io/5",
            "<!-- {0} --><script>'{0}'</script>".format(
                make_canonical_link_html("http://bad.net/")
            ),
        ),
        (6, "http://c.net/6", make_canonical_link_html("http://d.io/7")),
        (7, "http://d.io/7", make_canonical_link_html("http://[broken")),
        (8, "http://e.io/8", make_canonical_link_html("/9")),
        (9, None, make_canonical_link_html("http://bad.net/")),
    ]
    redirects = [
        ("http://short.io/4", "http://hop.io/"),
        ("http://hop.io", "http://good.org/fr/3"),
        (None, "http://b.io/5"),
    ]
    verdicts_df = apply_url_rules(
        create_pages_df(spark, rows),
        queries.URL_RULES,
        create_test_df(spark, "url string, target string", redirects),
    )
    blocked_aliases = {
        1: "bad.net/x?a=1&b=2",
        2: "bad.net/x?a=1&b=2",
        4: "bad.net/x?a=1&b=2",
        6: None,
        7: "c.net/6",
    }
    expected = [
        (
            page_id,
            BLOCK if page_id in blocked_aliases else ALLOW,
            blocked_aliases.get(page_id),
        )
        for page_id, _, _ in rows
    ]
    assert to_multiset(
        verdicts_df.select("page_id", "verdict", "blocked_alias")
    ) == to_multiset(expected)


def test_links_and_aliases_are_not_broadcast(spark, session_settings, monkeypatch):
    session_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    plans = []

    def capture_plan_and_materialise(df):
        df.collect()
        plans.append(get_executed_plan(df))
        return materialise(df)

    monkeypatch.setattr(components, "materialise", capture_plan_and_materialise)
    redirect_chain = [*(f"http://a.io/{i}" for i in range(4)), "http://bad.net/"]
    redirects_df = create_test_df(
        spark,
        "url string, target string",
        list(zip(redirect_chain, redirect_chain[1:])),
    )
    verdicts_df = capture_plan_and_materialise(
        apply_url_rules(
            create_pages_df(spark, [(1, redirect_chain[0], "")]),
            queries.URL_RULES,
            redirects_df,
        )
    )
    assert verdicts_df.first().blocked_alias == "bad.net/"
    assert sum("Join" in plan for plan in plans) > 2
    assert not any("Broadcast" in plan for plan in plans)


def test_allow_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule(BLOCK, "a.io", "/"), UrlRule(ALLOW, "io", "/ab")]
    assert (
        apply_url_rules(create_pages_df(spark, [(1, "http://a.io/abc", "")]), rules)
        .first()
        .rule
        == "io/ab"
    )


def test_empty_input_without_rules_returns_no_rows(spark):
    assert apply_url_rules(create_pages_df(spark, []), []).collect() == []


def test_sample_verdicts_match_reference_implementation(spark, sample_dir):
    def compute_expected_row(page):
        _, host, path, _, _ = urlsplit(page.url)
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        return (
            page.page_id,
            host,
            path,
            rule and rule.host + rule.path,
            rule.verdict if rule else ALLOW,
            None,
        )

    expected = map(
        compute_expected_row, queries.read(spark, sample_dir, "pages").collect()
    )
    assert to_multiset(queries.url_verdicts(spark, sample_dir)) == to_multiset(expected)
