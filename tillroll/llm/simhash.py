"""Near-duplicate detection using SimHash and a meet-in-the-middle search over Hamming balls.

Two fingerprints within Hamming distance r share a variant about r/2 bits from each, so each fingerprint is expanded
into its variants, which serve as the join key. Fingerprints are deduplicated first, which rules out hot keys: the
number of fingerprints per variant is bounded by the size of its Hamming ball.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import ceil

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import salted_lookup_join
from tillroll.llm.components import connected_components
from tillroll.llm.texts import (
    with_row_key,
    map_texts,
    iter_text_chunks,
    row_key,
    sanitise_text,
)
from tillroll.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
# Target number of entries in each task's hash table for the variant join.
_HUBS_PER_TASK = 500_000


def compute_simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer, with each bit set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a
    single shingle, and a text with no words has fingerprint zero.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return enough edges between distinct fingerprints within `max_distance` to preserve the connected components.

    Each fingerprint emits all variants within half the distance, rounded down (its inner ball). An odd distance
    needs one extra bit flip on one side. In any pair, one fingerprint has most of the differing bits set, so the
    extra variants only need to clear bits. At distance 3 this gives about 560 variants in total instead of 2,081.

    Any fingerprint that emits a variant is within range of those that have the variant in their inner ball. Each is
    linked to the smallest of those, the variant's hub, so a bucket produces a star graph instead of all pairs.
    """
    radius, is_odd = divmod(max_distance, 2)
    inner_masks = [
        mask for num_flips in range(radius + 1) for mask in _bit_flip_masks(num_flips)
    ]
    outer_masks = _bit_flip_masks(radius + 1) if is_odd else []
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, ceil(fingerprints.count() * len(inner_masks) / _HUBS_PER_TASK)
    )
    fingerprint = F.col("fingerprint")
    mask = F.col("mask")

    def explode_variants(masks: list[int]) -> DataFrame:
        exploded = fingerprints.repartition(num_partitions).select(
            fingerprint, F.explode(_long_array(masks)).alias("mask")
        )
        pruned = exploded.filter(
            (F.bit_count(mask) <= radius) | (fingerprint.bitwiseAND(mask) == mask)
        )
        return pruned.select(
            fingerprint.bitwiseXOR(mask).alias("variant"), fingerprint
        ).repartition(num_partitions, "variant")

    hubs = (
        explode_variants(inner_masks)
        .groupBy("variant")
        .agg(F.min(fingerprint).alias("hub"))
    )
    edges = (
        explode_variants(inner_masks + outer_masks)
        .join(hubs.hint("shuffle_hash"), "variant")
        .select(fingerprint, "hub")
        .distinct()
    )
    return edges.filter(
        F.bit_count(fingerprint.bitwiseXOR(F.col("hub"))).between(1, max_distance)
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and empty texts have fingerprint zero, which is matched like any other. Texts are never truncated, and
    duplicate rows are preserved. Rows with null ids still link other rows; a group containing only such rows has a
    null `component_id`. Other columns are ignored, and empty input returns an empty result.
    """
    members = _assign_groups(documents, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", F.col("first.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns, choosing the smallest id (nulls last)."""
    canonical_keys = (
        _assign_groups(documents, shingle_words, max_distance)
        .filter("key = first.key")
        .select("key")
        .distinct()
    )
    # Join order matters: the left key is retained. The other key needs a cast, which would shuffle the texts again.
    return (
        canonical_keys.join(with_row_key(documents), "key")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its group's canonical row identified by `first`."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and the distance cannot be negative")
    texts = documents.select(row_key(), sanitise_text())
    hashed = materialise(
        map_texts(
            texts,
            "fingerprint bigint",
            lambda text: compute_simhash(text, shingle_words),
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    fingerprints = materialise(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        find_near_duplicate_edges(fingerprints.select("fingerprint"), max_distance)
    )
    members = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    min_keys = members.groupBy("component").agg(F.min("first").alias("earliest"))
    canonical = salted_lookup_join(
        components, min_keys, "component", "node"
    ).withColumnRenamed("node", "fingerprint")
    groups = fingerprints.join(canonical, "fingerprint", "left")
    groups = groups.select(
        "fingerprint", F.coalesce("earliest", "first").alias("first")
    )
    return salted_lookup_join(hashed, groups, "fingerprint", "key")


def _iter_shingle_batches(text: str, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the text's shingles in batches of bounded size."""
    words, word_count = [], 0
    for chunk in iter_text_chunks(text):
        new_words = chunk.encode().lower().split()
        words, word_count = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, word_count + len(new_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < word_count < shingle_words:
        yield iter([b" ".join(words)])


def _bit_flip_masks(num_flips: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), num_flips)
    ]


def _long_array(unsigned: list[int]) -> Column:
    signed = np.array(unsigned, np.uint64).view(np.int64)
    return F.split(F.lit(",".join(map(str, signed))), ",").cast("array<bigint>")
