"""Detect benchmark passages in documents using spaced seeds, allowing for word substitutions.

A seed hashes the words at a mask's 1 positions, so substitutions at 0 positions do not affect it. The benchmark
and the documents are joined on their seeds. Each seed includes its context (the surrounding words), so overlaps
can be verified without reading the texts again.

A common phrase, such as a prefix shared by a thousand questions, would pair every document containing it with all
those items. Seeds with many distinct benchmark contexts are therefore treated as hot, and both sides replace them
with extended seeds that each cover a whole overlap. This bounds the work per document word for any benchmark.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import salted_lookup_join
from tillroll.llm.texts import map_texts, row_key, sanitise_text, exclude_by_key
from tillroll.llm.words import Alphabet, hash_multipliers
from tillroll.sources.scratch import materialise

# A seed is hot if it has more than this many distinct contexts in the benchmark.
MAX_CONTEXTS = 32

_SEEDS_SCHEMA = (
    "seeds array<struct<seed: bigint, start: int, n_words: int, around: array<int>>>"
)
# Padding sentinels. Word hashes are odd, so these never match a word or each other.
_DOCUMENT_BLANK, _ITEM_BLANK = 0, 2

# The Bloom filter has at most 2**22 slots of 64 bits (32 MB). A seed sets three bits of one slot.
_MAX_SLOT_BITS = 22
_BLOOM_BIT_OFFSETS = (16, 22, 28)


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if `window` aligned words differ in at most `substitutions` positions.

    Items too short for that must match in full, and items with fewer than `min_words` words are ignored.
    The masks are validated on construction to ensure that every overlap produces a seed.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self):
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("a mask begins and ends with 1 and fits the window")
        cases = [
            (self.window, set(mismatches))
            for mismatches in combinations(range(self.window), self.substitutions)
        ]
        for length, mismatches in [*cases, (self.min_words, set())]:
            if not any(
                all(
                    bit == "0" or start + offset not in mismatches
                    for offset, bit in enumerate(mask)
                )
                for mask in self.masks
                for start in range(length - len(mask) + 1)
            ):
                raise ValueError(
                    f"the masks miss {length} words with substitutions at {sorted(mismatches)}"
                )

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    def extensions(self) -> dict[str, np.ndarray]:
        """Map each mask to its extended masks, as boolean rows over the seed's context.

        Each pattern with the minimum number of matching words is one row, assigned to the first mask that fits it.
        """
        min_matches = self.window - self.substitutions
        patterns = [
            {0, *rest} for rest in combinations(range(1, self.window), min_matches - 1)
        ]
        patterns += [
            set(range(length)) for length in range(self.min_words, min_matches)
        ]
        context_offsets = range(-self.reach, self.window)
        rows_by_mask = {mask: [] for mask in self.masks}
        for pattern in patterns:
            mask, start = next(
                (mask, start)
                for mask in self.masks
                for start in sorted(pattern)
                if all(
                    bit == "0" or start + offset in pattern
                    for offset, bit in enumerate(mask)
                )
            )
            rows_by_mask[mask].append(
                [start + offset in pattern for offset in context_offsets]
            )
        return {
            mask: np.array(rows, bool).reshape(-1, len(context_offsets))
            for mask, rows in rows_by_mask.items()
        }


def find_candidate_pairs(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_contexts: int = MAX_CONTEXTS,
) -> DataFrame:
    """Join on seeds to pair each document context (`around`) with its candidate benchmark contexts (`expected`).

    Each seed matches at most about `max_contexts` rows. A bounded-size Bloom filter drops the seeds of clean text
    before the shuffle; a benchmark that saturates it makes the join larger. Neither bound causes missed overlaps.
    """
    context_counts = _build_seed_contexts(benchmark, rule).groupBy("seed").count()
    hot_seeds = materialise(
        context_counts.filter(F.col("count") > max_contexts).select("seed")
    )
    hot_seed_filter = _build_bloom_filter(hot_seeds)
    benchmark_contexts = materialise(
        _build_seed_contexts(benchmark, rule, hot_seed_filter)
    )
    candidate_filter = _build_bloom_filter(
        benchmark_contexts.select("seed").union(hot_seeds)
    )
    document_seeds = materialise(
        _extract_seeds(
            documents.select(row_key(), sanitise_text()),
            rule,
            _DOCUMENT_BLANK,
            hot_seed_filter,
            candidate_filter,
        )
    )
    return salted_lookup_join(
        document_seeds, benchmark_contexts, "seed", "key", "start", how="inner"
    )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_contexts: int = MAX_CONTEXTS,
) -> DataFrame:
    """Return one row per contaminated document `key`, with the smallest overlapping `item_id` (nulls last) and the
    `first_word` and `last_word` positions of its overlap. Words are case-insensitive runs of letters and digits.
    """
    match_positions = F.col("agreeing")
    match_offset = F.col("needed") - 1
    context_start = F.col("start") - rule.reach
    nullable_positions = F.transform(
        "around",
        lambda word, index: F.when(
            word == F.col("expected")[index], context_start + index
        ),
    )
    # Two matching words bound an overlap if they span enough matches within one window.
    overlap_starts = F.filter(
        match_positions,
        lambda pos, index: F.get(match_positions, index + match_offset) - pos
        < rule.window,
    )
    overlap_ends = F.filter(
        match_positions,
        lambda pos, index: pos - F.get(match_positions, index - match_offset)
        < rule.window,
    )

    pairs = find_candidate_pairs(documents, benchmark, rule, max_contexts).withColumn(
        "agreeing", F.array_compact(nullable_positions)
    )
    bounds = (
        F.min(F.array_min(overlap_starts)).alias("first_word"),
        F.max(F.array_max(overlap_ends)).alias("last_word"),
    )
    overlaps = pairs.groupBy("key", "item_id").agg(*bounds).dropna(subset="first_word")
    min_item_hit = F.min(
        F.struct(F.isnull("item_id"), "item_id", "first_word", "last_word")
    ).alias("hit")
    return (
        overlaps.groupBy("key")
        .agg(min_item_hit)
        .select("key", "hit.item_id", "hit.first_word", "hit.last_word")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and, for contaminated rows, the `evidence`.

    Null and empty texts never match, and texts are not truncated. Each row is evaluated on its own text, even if its
    id is null or duplicated. Items sharing an id, including null, count as one. If several items match, the evidence
    reports the smallest id. Other columns are ignored. An empty benchmark flags no rows.
    """
    is_contaminated = F.col("first_word").isNotNull()
    evidence = F.when(
        is_contaminated,
        F.format_string("item %s at words %d-%d", "item_id", "first_word", "last_word"),
    )
    joined_df = documents.select(row_key()).join(
        find_overlaps(documents, benchmark, rule), "key", "left"
    )
    return joined_df.select(
        "key.doc_id", is_contaminated.alias("contaminated"), evidence.alias("evidence")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns."""
    return exclude_by_key(
        documents, materialise(find_overlaps(documents, benchmark, rule).select("key"))
    )


def _build_seed_contexts(
    benchmark: DataFrame, rule: OverlapRule, hot_seed_filter: np.ndarray | None = None
) -> DataFrame:
    """Return each seed's distinct contexts, with the required match count (`needed`) and the smallest `item_id`."""
    seeds = _extract_seeds(
        benchmark.select("item_id", sanitise_text()), rule, _ITEM_BLANK, hot_seed_filter
    )
    min_matches = F.least("n_words", F.lit(rule.window - rule.substitutions))
    has_enough_words = (F.col("n_words") >= rule.min_words) & (
        F.size(F.array_remove("around", _ITEM_BLANK)) >= min_matches
    )
    contexts = seeds.filter(has_enough_words).groupBy(
        "seed", min_matches.alias("needed"), F.col("around").alias("expected")
    )
    return contexts.agg(F.min("item_id").alias("item_id"))


def _extract_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    pad_value: int,
    hot_seed_filter: np.ndarray | None,
    candidate_filter: np.ndarray | None = None,
) -> DataFrame:
    """Return one row per seed that passes `candidate_filter`, replacing those in `hot_seed_filter` with extended seeds."""
    alphabet = Alphabet(r"\p{L}\p{M}\p{N}")
    lookback = rule.reach
    window = rule.window
    extensions = rule.extensions()
    kernels = {
        mask: hash_multipliers(mask, len(mask)) * np.array([bit == "1" for bit in mask])
        for mask in rule.masks
    }
    extended_kernels = {
        mask: hash_multipliers(f"{mask}+", lookback + window) * rows
        for mask, rows in extensions.items()
    }

    def get_candidate_indices(seeds: np.ndarray) -> Sequence[int]:
        return (
            range(len(seeds))
            if candidate_filter is None
            else _probe_bloom_filter(seeds, candidate_filter)
        )

    def extend_seed(mask: str, context: np.ndarray) -> list[tuple]:
        seeds = extended_kernels[mask] @ context.astype(np.uint64)
        return [
            (seeds[row], np.where(extensions[mask][row], context, pad_value))
            for row in get_candidate_indices(seeds)
        ]

    def extract_text_seeds(text: str) -> list[tuple]:
        word_hashes = alphabet.word_hashes(text)
        hashes_uint64 = word_hashes.astype(np.uint64)
        records = []
        for mask in (mask for mask in kernels if len(mask) <= len(word_hashes)):
            seeds = np.correlate(hashes_uint64, kernels[mask])
            if starts := get_candidate_indices(seeds):
                padded = np.pad(
                    word_hashes, (lookback, window), constant_values=pad_value
                )
                hot_indices = (
                    set()
                    if hot_seed_filter is None
                    else set(_probe_bloom_filter(seeds[starts], hot_seed_filter))
                )
                for index, start in enumerate(starts):
                    context = padded[start : start + lookback + window]
                    for seed, seed_context in (
                        extend_seed(mask, context)
                        if index in hot_indices
                        else [(seeds[start], context)]
                    ):
                        records.append(
                            (
                                seed.view(np.int64),
                                start,
                                len(word_hashes),
                                seed_context.view(np.int32),
                            )
                        )
        return records

    return (
        map_texts(texts, _SEEDS_SCHEMA, extract_text_seeds)
        .select("*", F.inline("seeds"))
        .drop("seeds")
    )


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    slot_bits = min(seeds_df.count().bit_length() + 2, _MAX_SLOT_BITS)
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.expr(f"shiftleft(1L, int((seed >> {offset}) & 63))")
            for offset in _BLOOM_BIT_OFFSETS
        ),
    )
    slots = (
        seeds_df.groupBy(F.shiftrightunsigned("seed", 64 - slot_bits))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << slot_bits, np.int64)
    bloom_filter[slots[0].to_numpy()] = slots[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> list[int]:
    """Return the indices of the seeds that may be in the filter."""
    slots = bloom_filter.take(
        (seeds >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    )
    present = reduce(
        np.bitwise_and,
        (slots >> ((seeds >> offset) & 63) for offset in _BLOOM_BIT_OFFSETS),
    )
    return (present & 1).nonzero()[0].tolist()
