"""Test token counts against `tokenizers` and token IDs against `tiktoken`, running both on unchunked texts."""

import base64
import hashlib
import json
from pathlib import Path
from random import Random

import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.support import (
    to_multiset,
    documents,
    generate_random_texts,
    create_test_df,
    with_edge_case_rows,
)
from tillroll.llm import byte_bpe, queries
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.vocabularies import vocabulary_path

TEXT_FRAGMENTS = [
    *(
        "the",
        " quick",
        "we'll",
        "'",
        "l",
        "'s",
        "123",
        "...",
        "é",
        "中文",
        "😀",
        "▁",
        "<unk>",
        "<|endoftext|>",
        "<|end",
    ),
    *(
        " ",
        " ",
        "   ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        "\x85",
        "\x1c",
        "\x00",
        "\N{IDEOGRAPHIC SPACE}",
    ),
]


@pytest.fixture(scope="module")
def whole_count():
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.TOKENIZER_FILE))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def load_reference_encoder(name):
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def build_character_class_probes():
    """Build rows that append `'s` to each code point to reveal its character class.

    An apostrophe merges with preceding punctuation, but starts a new pre-token after a letter, digit or whitespace.
    """
    probes = [
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    return [
        (start, "".join(probes[start : start + 500]))
        for start in range(0, len(probes), 500)
    ]


@pytest.mark.parametrize("chunk, overlap", [(37, 24), (16_384, 128)])
def test_chunked_counts_match_unchunked_counts(spark, whole_count, chunk, overlap):
    boundary_texts = ["a" * chunk + "b", "a " * chunk, "7" * (chunk + overlap)]
    hard_to_split_texts = [
        "ab" * 9000 + " end",
        "x" + " " * 17_000 + "y",
        *boundary_texts,
    ]
    rows = with_edge_case_rows(
        [
            *generate_random_texts(Random(7), TEXT_FRAGMENTS, 400, 120),
            *hard_to_split_texts,
        ]
    )
    counts_df = count_tokens(
        documents(spark, rows), vocabulary_path(queries.TOKENIZER_FILE), chunk, overlap
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len((text or "").encode()), whole_count(text or ""))
        for doc_id, text in rows
    )


def test_counts_match_tokenizers_for_every_character(spark, whole_count):
    rows = build_character_class_probes()
    counts_df = count_tokens(
        documents(spark, rows), vocabulary_path(queries.TOKENIZER_FILE)
    )
    assert to_multiset(counts_df.drop("n_bytes")) == to_multiset(
        (doc_id, whole_count(text)) for doc_id, text in rows
    )


def test_uses_explicit_merges_when_ranks_cannot_represent_them(spark, tmp_path):
    config = json.loads(Path(vocabulary_path(queries.TOKENIZER_FILE)).read_text())
    tokens = [
        *(token for token in config["model"]["vocab"] if len(token) == 1),
        "ab",
        "bc",
        "abc",
    ]
    merges = [["a", "b"], ["b", "c"], ["a", "bc"]]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    (tmp_path / "small.json").write_text(json.dumps(config | {"added_tokens": []}))
    assert (
        count_tokens(documents(spark, [(1, "abc")]), str(tmp_path / "small.json"))
        .first()
        .n_tokens
        == 2
    )


def test_sample_counts_match_reference(spark, sample_dir, sample_texts, whole_count):
    counts = {doc_id: whole_count(text) for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(expected)


def test_rejects_tokenizer_without_safe_chunk_boundaries(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    model = byte_bpe.load_model(vocabulary_path(name))
    reference_encode = load_reference_encoder(name)
    long_texts = [
        "ab" * 9000,
        "a long text, 1\n" * 75_000,
        "".join(map(chr, range(0x800))),
    ]
    rows = with_edge_case_rows(
        [*generate_random_texts(Random(8), TEXT_FRAGMENTS, 300, 40), *long_texts]
    )
    decoded_df = byte_bpe.decode(byte_bpe.encode(documents(spark, rows), model), model)
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_encoding_matches_tiktoken_for_every_vocabulary_token(spark):
    path = vocabulary_path(queries.RANKS_FILE)
    reference_encode = load_reference_encoder(queries.RANKS_FILE)
    tokens = [
        base64.b64decode(token).decode(errors="ignore")
        for token in Path(path).read_bytes().split()[::2]
    ]
    text = "\n".join(tokens)
    encoded_df = byte_bpe.encode(
        documents(spark, [(1, text)]), byte_bpe.load_model(path)
    )
    assert encoded_df.first().token_ids == reference_encode(text)


def test_pre_tokenisation_matches_tiktoken_for_every_character(spark):
    path = vocabulary_path(queries.RANKS_FILE)
    reference_encode = load_reference_encoder(queries.RANKS_FILE)
    rows = build_character_class_probes()
    rows.append((-1, "".join(text for _, text in rows) * 2))
    token_ids_by_doc = dict(
        byte_bpe.encode(documents(spark, rows), byte_bpe.load_model(path)).collect()
    )
    assert [
        doc_id
        for doc_id, text in rows
        if token_ids_by_doc[doc_id] != reference_encode(text)
    ] == []


def test_invalid_token_ids_decode_to_null(spark):
    cases = [
        ([64, 65], b"ab"),
        ([], b""),
        ([127], b"\xc3"),
        *((ids, None) for ids in (None, [None], [-1], [50_256])),
    ]
    df = create_test_df(spark, "token_ids array<int>", [*cases, ([99_999],)])
    decoded_df = byte_bpe.decode(
        df, byte_bpe.load_model(vocabulary_path(queries.RANKS_FILE))
    )
    assert to_multiset(decoded_df.select("token_ids", "decoded")) == to_multiset(
        [*cases, ([99_999], None)]
    )


def test_sample_digests_match_reference(spark, sample_dir, sample_texts):
    reference_encode = load_reference_encoder(queries.RANKS_FILE)

    def build_expected_row(doc_id, text):
        ids = reference_encode(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (" ".join(map(str, ids)), text)
            ),
        )

    assert to_multiset(queries.token_digests(spark, sample_dir)) == to_multiset(
        build_expected_row(*row) for row in sample_texts.items()
    )


def test_handles_empty_input(spark):
    assert (
        count_tokens(
            documents(spark, []), vocabulary_path(queries.TOKENIZER_FILE)
        ).collect()
        == []
    )
    model = byte_bpe.load_model(vocabulary_path(queries.RANKS_FILE))
    assert byte_bpe.encode(documents(spark, []), model).collect() == []
