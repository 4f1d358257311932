"""Computes exact token counts, encoding large texts as overlapping chunks in parallel.

A byte-level BPE tokenizer splits text into pre-tokens using a pattern with no lookbehind, and never merges across
pre-tokens. Once two chunks start a pre-token at the same offset, they therefore agree from that point on. By
induction, the left chunk is correct except near its truncated end, so any shared offset before that is a safe splice
point. If an overlap has none, such as inside a very long word, the text is re-chunked with a wider overlap.
"""

import json
import re
from collections.abc import Callable
from functools import reduce
from pathlib import Path
from typing import NamedTuple

import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.spans import split_into_blocks, let
from tillroll.llm.texts import map_text_batches, row_key, sanitise_text
from tillroll.llm.vocabularies import SPLIT_PATTERN
from tillroll.sources.scratch import materialise

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128

_WIDENING_FACTOR = 16
# Maximum number of characters the split pattern can look ahead past a pre-token.
_LOOKAHEAD = 3
# A pre-token always ends where a space or newline follows a non-whitespace character.
_WORD_END = re.compile(r"(?<=\S)(?=[ \n])")
_UP_TO_LAST_WORD_END = re.compile(rf".*{_WORD_END.pattern}", re.DOTALL)


class _Vocabulary(NamedTuple):
    """A tokenizer's JSON definition, special tokens, and mergeable ranks if its merges convert losslessly."""

    definition: str
    special: list[str]
    ranks: dict[bytes, int] | None


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, as if its text were encoded in one pass.

    `tokenizer_path` is a byte-level BPE file in the `tokenizers` format. No special tokens are added, and any that
    appear in the text count as one token each. Null and empty texts have zero tokens. Chunk and overlap sizes never
    affect the counts. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap has to be positive and no longer than a chunk")
    vocabulary = _load(tokenizer_path)
    texts = documents.select(row_key(), sanitise_text()).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )
    needs_chunking = F.length("text") > chunk_chars
    short_texts = texts.filter(~needs_chunking).select("key.doc_id", "n_bytes", "text")
    results = [
        map_text_batches(
            short_texts, "n_tokens bigint", lambda: _Encoder(vocabulary).counts
        )
    ]

    pending = texts.filter(needs_chunking)
    while True:
        chunks = materialise(
            _encode_chunks(pending, vocabulary, chunk_chars, overlap_chars)
        )
        totals = _splice_chunks(chunks)
        byte_counts = chunks.filter("number = 0").select("key", "n_bytes")
        results.append(
            byte_counts.join(totals.filter("aligned"), "key").select(
                "key.doc_id", "n_bytes", "n_tokens"
            )
        )
        unaligned = totals.filter("NOT aligned")
        if not unaligned.count():
            return reduce(DataFrame.union, results)
        pending = materialise(pending.join(unaligned, "key", "left_semi"))
        overlap_chars *= _WIDENING_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)


def _encode_chunks(
    texts: DataFrame, vocabulary: _Vocabulary, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's `n_tokens`, plus `head` and `tail` maps from candidate splice points to token offsets."""

    def add_overlap(blocks: Column) -> Column:
        return F.transform(
            blocks,
            lambda block, i: F.concat_ws(
                "", block, F.left(F.get(blocks, i + 1), F.lit(overlap))
            ),
        )

    def create_mapper() -> Callable[[list[str]], list]:
        encoder = _Encoder(vocabulary)
        return lambda chunks: list(
            zip(*(encoder.with_seams(chunk, stride, overlap) for chunk in chunks))
        )

    chunk_expr = F.posexplode_outer(
        let(split_into_blocks(F.col("text"), stride), add_overlap)
    ).alias("number", "text")
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = texts.select("key", "n_bytes", chunk_expr).repartition(
        num_partitions, "key", "number"
    )
    return map_text_batches(
        chunks, "n_tokens bigint, head map<int, int>, tail map<int, int>", create_mapper
    )


def _splice_chunks(chunks: DataFrame) -> DataFrame:
    """Compute `n_tokens` per text. The total is valid only if `aligned`: all adjacent chunks share a splice point."""
    next_head = F.lead("head").over(Window.partitionBy("key").orderBy("number"))
    chunk_pairs = chunks.dropDuplicates(["key", "number"]).withColumn("next", next_head)
    splice_point = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next"))
    )
    net_tokens = F.when(F.col("next").isNull(), F.col("n_tokens")).otherwise(
        F.col("tail")[splice_point] - F.col("next")[splice_point]
    )
    return chunk_pairs.groupBy("key").agg(
        F.sum(net_tokens).alias("n_tokens"),
        F.every(net_tokens.isNotNull()).alias("aligned"),
    )


class _Encoder:
    """Encodes chunk overlaps with offsets. The rest only needs a count, which is six times as fast with tiktoken."""

    def __init__(self, vocabulary: _Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._special = vocabulary.special
        # Number of characters at the end of a chunk whose tokens may be affected by truncation.
        self._guard = _LOOKAHEAD + max(map(len, vocabulary.special), default=0)
        self._by_rank = vocabulary.ranks and tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def counts(self, texts: list[str]) -> list[list[int]]:
        """Return the token count of each text as a single output column."""
        return [[self._count(text) for text in texts]]

    def with_seams(
        self, chunk: str, stride: int, overlap: int
    ) -> tuple[int, list, list]:
        """Return a chunk's token count and the (position, token offset) splice points in its head and tail."""
        head_match = _WORD_END.search(chunk, overlap)
        tail_match = _UP_TO_LAST_WORD_END.match(chunk, 0, stride + 1)
        head_end = head_match.start() if head_match else len(chunk)
        tail_start = max(tail_match.end() if tail_match else 0, head_end)
        starts = self._pre_token_starts(chunk[:head_end], 0, 0)
        tokens_before_tail = starts[head_end] + self._count(chunk[head_end:tail_start])
        starts |= self._pre_token_starts(
            chunk[tail_start:], tail_start, tokens_before_tail
        )
        safe_end = (
            len(chunk) - self._guard if len(chunk) == stride + overlap else len(chunk)
        )
        return (
            starts[len(chunk)],
            [
                (position, count)
                for position, count in starts.items()
                if position <= overlap
            ],
            [
                (position - stride, count)
                for position, count in starts.items()
                if stride <= position <= safe_end
            ],
        )

    def _count(self, text: str) -> int:
        if self._by_rank and not any(token in text for token in self._special):
            return len(self._by_rank.encode_to_numpy(text, disallowed_special=()))
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def _pre_token_starts(
        self, text: str, char_offset: int, token_offset: int
    ) -> dict[int, int]:
        """Map the start of each pre-token, and the end of the text, to the number of preceding tokens.

        Positions are shifted by `char_offset` and token counts by `token_offset`.
        """
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        start_indices = (
            index
            for index, word_id in enumerate(word_ids)
            if index == 0 or word_id != word_ids[index - 1]
        )
        starts = {offsets[index][0]: index for index in start_indices} | {
            len(text): len(word_ids)
        }
        return {
            char_offset + start: token_offset + index for start, index in starts.items()
        }


def _load(path: str) -> _Vocabulary:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(re.search(r"\s", token["content"]) for token in added_tokens)
    ):
        raise ValueError(
            f"splice points can be proven only for plain byte-level tokenizers, and {path} is none"
        )
    definition = json.dumps(
        config | {"truncation": None, "padding": None, "post_processor": None}
    )
    ranks = _build_mergeable_ranks(
        config["model"].get("merges", []), Tokenizer.from_str(definition)
    )
    return _Vocabulary(definition, [token["content"] for token in added_tokens], ranks)


def _build_mergeable_ranks(
    merges: list, tokenizer: Tokenizer
) -> dict[bytes, int] | None:
    """Convert BPE merges to tiktoken ranks, or return None if the two might not be equivalent.

    Merging by the rank of the merged token matches the merge list, provided that every token encodes to itself.
    """
    # In the tokenizer file, printable bytes map to themselves and the rest map to characters starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = dict(
        zip([*printable, *range(256, 512)], [*printable, *non_printable])
    )
    tokens = [
        *map(chr, byte_decoder),
        *("".join(pair).replace(" ", "") for pair in merges),
    ]
    model = tokenizer.model
    if not merges or model.ignore_merges or len(set(tokens)) < len(tokens):
        return None
    if any(
        [piece.value for piece in model.tokenize(token)] != [token] for token in tokens
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }
