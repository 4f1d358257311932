"""Bloom filter pre-filtering that keeps rows with no possible match out of a join's shuffle."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key sets one bit in every word of a single block. This limit caps the filter at 32 MB.
_MAX_BLOCKS = 1 << 19
_KEYS_PER_BLOCK = 40
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]


class BloomFilterSplit(NamedTuple):
    """Rows split into `candidates`, which still need an exact join, and `others`, which definitely have no match."""

    candidates: DataFrame
    others: DataFrame


class BloomFilter(NamedTuple):
    """A split block Bloom filter: the total number of `blocks` and the 64-bit `words` of each non-empty block."""

    blocks: int
    words: DataFrame


def build_bloom_filter(keys_df: DataFrame) -> BloomFilter:
    """Build a bounded-size Bloom filter from `keys_df`, which is read twice. False positives are possible."""
    num_blocks = min(math.ceil((keys_df.count() + 1) / _KEYS_PER_BLOCK), _MAX_BLOCKS)
    one = F.lit(1).cast("long")
    word_aggs = (
        F.bit_or(F.call_function("shiftleft", one, bit)).alias(word)
        for word, bit in _bit_positions().items()
    )
    hashed_df = keys_df.select(F.xxhash64(*keys_df.columns).alias("_digest"))
    return BloomFilter(
        num_blocks, hashed_df.groupBy(_block_index(num_blocks)).agg(*word_aggs)
    )


def sieve(
    df: DataFrame, build_side: DataFrame | BloomFilter, keys: Sequence[str]
) -> BloomFilterSplit:
    """Split `df`, without shuffling it, using a Bloom filter of the `keys` in `build_side`. Matching is null-safe.

    Only the filter is broadcast, and its size is bounded: more keys add false positives, but never false negatives.
    Both DataFrames are read more than once and should be cheap to compute. To reuse a filter across calls, pass
    it as `build_side`; it must have been built from keys of the same types.
    """
    if not isinstance(build_side, BloomFilter):
        build_side = build_bloom_filter(
            build_side.select(
                *(F.col(key).cast(df.schema[key].dataType) for key in keys)
            )
        )
    hashed_df = df.withColumn("_digest", F.xxhash64(*keys)).select(
        "*", _block_index(build_side.blocks)
    )
    probed_df = hashed_df.join(F.broadcast(build_side.words), "_block", "left")
    might_match = F.coalesce(
        reduce(
            and_, (F.bit_get(word, bit) == 1 for word, bit in _bit_positions().items())
        ),
        F.lit(False),
    )
    return BloomFilterSplit(
        probed_df.filter(might_match).select(df.columns),
        probed_df.filter(~might_match).select(df.columns),
    )


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("_digest"), F.lit(num_blocks)).alias("_block")


def _bit_positions() -> dict[str, Column]:
    return {
        word: F.shiftright("_digest", 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(_WORD_COLUMNS)
    }
