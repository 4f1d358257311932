"""Apply URL allowlist and blocklist rules to pages, propagating blocks to URL aliases.

Redirects and canonical links indicate that two URLs refer to the same resource. Each connected component of
that link graph is a group of aliases, so a mirror or a chain of short links cannot bypass a block.
"""

import re
from collections.abc import Sequence
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import salted_lookup_join
from tillroll.llm import markup
from tillroll.llm.components import connected_components
from tillroll.llm.texts import sanitise_text
from tillroll.llm.urls import normalise_url, extract_host, extract_path

ALLOW, BLOCK = "allow", "block"

_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+[\s;,]+(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` (given in lower case) or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, longest matching `rule`, `verdict` and `blocked_alias`.

    A rule matching the page's own URL takes precedence, so an explicit allow overrides blocked aliases. A page with no
    matching rule is blocked if a rule blocks any of its aliases, crawled or not; `blocked_alias` is the smallest such
    alias. Allows do not propagate, since any site could then unblock itself with a canonical link. `redirects`
    optionally adds the (`url`, `target`) pairs that a crawler saw in HTTP responses.

    Allow wins ties between rules of equal length. A null or malformed `url` has an empty host and path and no aliases.
    Null or empty `html` has no links; any other HTML is scanned in full. Duplicate rows are preserved and other columns
    are ignored. Rules are inlined in the query plan, which scales to a few thousand rules.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")
    links = (
        extract_redirect_links(pages)
        if redirects is None
        else extract_redirect_links(pages).union(redirects.select("url", "target"))
    )
    aliases = connected_components(
        links.select(normalise_url(F.col("url")), normalise_url(F.col("target")))
    )
    block_causes = _with_matching_rule(aliases, "node", rules).filter(
        F.col("rule.verdict") == BLOCK
    )
    block_causes = block_causes.groupBy("component").agg(F.min("node").alias("cause"))
    blocked = salted_lookup_join(
        aliases, block_causes, "component", "node", how="inner", may_broadcast=False
    ).drop("component")

    page_urls = pages.select(
        "page_id", "url", normalise_url(F.col("url")).alias("node")
    )
    page_urls = _with_matching_rule(
        salted_lookup_join(page_urls, blocked, "node", "page_id", may_broadcast=False),
        "node",
        rules,
    )
    # The normalised form of a page's own URL also counts as an alias.
    own_verdict = F.col("rule.verdict")
    cause = F.when(own_verdict.isNull(), F.col("cause")).when(
        own_verdict == BLOCK, F.least("cause", "node")
    )
    page_urls = _with_matching_rule(
        page_urls.select("page_id", "url", cause.alias("cause")), "url", rules
    )
    blocked_alias = F.when(
        F.col("rule").isNull(), F.substr("cause", F.lit(len("://") + 1))
    )
    verdict = F.coalesce(
        "rule.verdict", F.when(blocked_alias.isNotNull(), BLOCK), F.lit(ALLOW)
    )
    output_columns = (
        F.col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )
    return page_urls.select("page_id", "host", "path", *output_columns)


def extract_redirect_links(pages: DataFrame) -> DataFrame:
    """Return the page `url` and absolute `target` of every canonical link and meta refresh redirect."""
    candidates = pages.filter(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    targets_udf = F.udf(_parse_redirect_targets, "array<string>", useArrow=True)
    return candidates.select(
        "url",
        F.explode(targets_udf(sanitise_text("url"), sanitise_text("html"))).alias(
            "target"
        ),
    )


def _parse_redirect_targets(url: str, html: str) -> list[str]:
    base, links = "", []
    for _, tag, source in markup.tokenise_html(html):
        attrs = (
            markup.parse_attributes(source) if tag in ("base", "link", "meta") else {}
        )
        if tag == "base":
            base = base or attrs.get("href", "")
        elif tag == "link" and "canonical" in attrs.get("rel", "").lower().split():
            links.append(attrs.get("href", ""))
        elif attrs.get("http-equiv", "").lower() == "refresh" and (
            match := _META_REFRESH_PATTERN.match(attrs.get("content", ""))
        ):
            links.append(match[1])
    targets = []
    for link in filter(None, map(str.strip, links)):
        with suppress(ValueError):
            targets.append(urljoin(urljoin(url, base), link))
    return targets


def _with_matching_rule(df: DataFrame, url: str, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of a URL column, and the longest matching `rule` as a (name, verdict) struct."""
    host, path = F.col("host"), F.col("path")

    def rule_if_matched(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule))
    first_match = F.coalesce(
        *map(rule_if_matched, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )
    return df.withColumns(
        {"host": extract_host(F.col(url)), "path": extract_path(F.col(url))}
    ).withColumn("rule", first_match)
