"""Scans for credentials with regular expressions, using a trigram index to skip documents that cannot match.

The index is document-partitioned, as in search engines: each row is a segment of about 1 MB of text with its own
posting lists. Posting lists therefore do not grow with the corpus, and neither indexing nor searching needs a shuffle.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import sort_spans, find_regex_spans, spans_when
from tillroll.llm.texts import SLICE_BYTES, slices, sanitise_text
from tillroll.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query


class Rule(NamedTuple):
    """A detection rule for one kind of secret. A match counts only if `group` has at least `min_length` characters.

    The pattern must use syntax common to Java and Python, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus the published formats of common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("bearer", r"(?i)bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("login", r"://[^\s/:@]++:[^\s/@]++@"),
)


def build_index(
    documents: DataFrame, trigram_filter: Collection[int] | None = None
) -> DataFrame:
    """Build index segments with `postings` that map each trigram to the positions of the `documents` containing it.

    A full index can be stored as Parquet and reused with any rules. An index restricted to `trigram_filter` is much
    cheaper, but only supports rules that need no other trigrams.
    """
    texts = documents.select("doc_id", sanitise_text())

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.zeros(1 << 24, bool)
        trigram_mask[
            slice(None) if trigram_filter is None else list(trigram_filter)
        ] = True
        for batch in slices(batches):
            doc_trigrams = [
                _extract_trigrams(text.as_buffer().to_pybytes(), trigram_mask)
                for text in batch["text"]
            ]
            trigrams = np.concatenate(doc_trigrams)
            doc_positions = np.repeat(
                np.arange(len(doc_trigrams), dtype=np.int32),
                list(map(len, doc_trigrams)),
            )
            order = trigrams.argsort(kind="stable")
            keys, offsets = np.unique(trigrams[order], return_index=True)
            posting_lists = pa.ListArray.from_arrays(
                np.append(offsets, len(order)), doc_positions[order]
            )
            segment_docs = pa.ListArray.from_arrays(
                [0, len(batch)], batch.to_struct_array()
            )
            postings = pa.MapArray.from_arrays([0, len(keys)], keys, posting_lists)
            yield pa.record_batch(
                [segment_docs, postings], names=["documents", "postings"]
            )

    return texts.mapInArrow(
        build_segments,
        f"documents array<{texts.schema.simpleString()}>, postings map<int, array<int>>",
    )


def search_index(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id` and `spans` for each indexed document. A rule with no required trigrams scans every text."""
    candidate_lists = F.array(
        *(_candidate_positions(build_trigram_query(rule.pattern)) for rule in rules)
    )
    segments = index.select("documents", candidate_lists.alias("lists"))
    documents = segments.select(
        "lists", F.posexplode("documents").alias("place", "document")
    )

    def apply_rule(rule_index: int, rule: Rule) -> Column:
        def has_min_length(value: Column) -> Column:
            captured = (
                F.regexp_extract(value, rule.pattern, rule.group)
                if rule.group
                else value
            )
            return F.length(captured) >= rule.min_length

        is_candidate = F.coalesce(
            F.array_contains(F.col("lists")[rule_index], F.col("place")), F.lit(True)
        )
        return spans_when(
            is_candidate,
            find_regex_spans(
                F.col("document.text"), rule.kind, rule.pattern, has_min_length
            ),
        )

    matches = F.concat(
        *(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules))
    )
    spans = sort_spans(
        F.transform(matches, lambda span: span.dropFields("value")),
        [rule.kind for rule in rules],
    )
    return documents.select("document.doc_id", spans.alias("spans"))


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id` and `spans` for each row. Spans contain `kind`, `start` and `end`, never the secret itself.

    Each rule's matches are leftmost and non-overlapping; matches from different rules may overlap. Spans are sorted
    by start, then by rule order. Texts are searched in full, and null or empty texts have no spans. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """
    if not rules:
        raise ValueError("there is no rule to search for")
    required_trigrams = set().union(
        *(build_trigram_query(rule.pattern).trigrams() for rule in rules)
    )
    return search_index(build_index(documents, required_trigrams), rules)


def _candidate_positions(query: Query | int) -> Column:
    """Return the positions of a segment's documents that satisfy the query. Null means all documents."""
    if query == MATCH_ALL:
        return F.lit(None).cast("array<int>")
    if isinstance(query, int):
        return F.expr(f"coalesce(postings[{query}], array())")
    return reduce(
        F.array_intersect if query.needs_all else F.array_union,
        map(_candidate_positions, query.parts),
    )


def _extract_trigrams(text: bytes, trigram_mask: np.ndarray) -> np.ndarray:
    """Return the distinct trigrams in the text that are selected by `trigram_mask`."""
    distinct_trigrams = np.empty(0, np.int32)
    for start in range(0, len(text), SLICE_BYTES):
        codes = np.frombuffer(
            text[start : start + SLICE_BYTES + 2].lower(), np.uint8
        ).astype(np.int32)
        trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
        distinct_trigrams = np.union1d(
            distinct_trigrams, trigrams[trigram_mask.take(trigrams)]
        )
    return distinct_trigrams
