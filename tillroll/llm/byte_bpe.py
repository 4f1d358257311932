"""Byte-level BPE using SentencePiece's merge loop, with a model built directly from a token rank file.

Each byte maps to one character, and each token to a piece made of those characters, scored by its negative rank.
With normalisation disabled, SentencePiece always merges the leftmost pair of lowest rank, matching byte-level BPE.
"""

import base64
import struct
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.pre_tokens import PreTokeniser
from tillroll.llm.texts import SLICE_BYTES, map_text_batches, sanitise_text
from tillroll.llm.vocabularies import SPLIT_PATTERN

# Map byte b to code point U+0100 + b so that no piece contains a character that SentencePiece treats specially.
_BYTE_TO_CODEPOINT = {byte: 0x100 + byte for byte in range(256)}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

# Piece type and model type enum values from SentencePiece's protobuf schema.
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_BPE_MODEL_TYPE = 2

_PRE_TOKEN_BATCH_SIZE = 100_000
# A task clears its pre-token cache once it exceeds this many entries (about 60 MB).
_MAX_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class BytePairModel:
    """A serialised SentencePiece model whose piece ids equal the token ranks, together with its pre-tokeniser."""

    serialised: bytes
    splitter: PreTokeniser


def load_model(path: str, pattern: str = SPLIT_PATTERN) -> BytePairModel:
    """Load a model from a file with one base64 token and its rank per line. All 256 bytes must be tokens."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if not {bytes([byte]) for byte in range(256)} <= set(tokens.values()):
        raise ValueError(
            f"{path} lacks some single bytes, so it cannot encode every text"
        )

    def serialise_piece(piece: str, score: float, piece_type: int) -> bytes:
        return _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, piece.encode())
            + _encode_protobuf_field(2, score)
            + _encode_protobuf_field(3, piece_type),
        )

    pieces = [
        (
            serialise_piece(_bytes_to_unicode(tokens[rank]), float(-rank), _NORMAL)
            if tokens.get(rank)
            else serialise_piece(f"<{rank}>", 0.0, _CONTROL)
        )
        for rank in range(max(tokens) + 1)
    ]
    trainer_spec = _encode_protobuf_field(3, _BPE_MODEL_TYPE)
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normaliser_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    serialised = b"".join(
        [
            *pieces,
            serialise_piece("<unk>", 0.0, _UNKNOWN),
            _encode_protobuf_field(2, trainer_spec),
            _encode_protobuf_field(3, normaliser_spec),
        ]
    )
    return BytePairModel(serialised, PreTokeniser(pattern))


def encode(
    documents: DataFrame,
    model: BytePairModel,
    keep_columns: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Tokenise each text, returning `keep_columns` and `token_ids`. With `verify`, also return the `decoded` bytes.

    There are no special tokens and no truncation. Null and empty texts produce no ids. Rank ties merge leftmost
    first. Rows are encoded independently, so nulls and duplicates pass through; other columns are ignored.
    """

    def build_batch_encoder() -> Callable[[list[str]], list]:
        processor = SentencePieceProcessor(model_proto=model.serialised)
        encoder = _build_encoder(processor, model.splitter)
        decoder = _build_decoder(processor) if verify else None

        def encode_batch(texts: list[str]) -> list:
            ids = encoder(texts)
            return [ids, decoder(ids)] if verify else [ids]

        return encode_batch

    output_schema = (
        "token_ids array<int>, decoded binary" if verify else "token_ids array<int>"
    )
    return map_text_batches(
        documents.select(*keep_columns, sanitise_text()),
        output_schema,
        build_batch_encoder,
    )


def decode(df: DataFrame, model: BytePairModel) -> DataFrame:
    """Add or replace `decoded`, the bytes of `token_ids`. It is null if the array is null or has a null or unknown id."""

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            _build_decoder(SentencePieceProcessor(model_proto=model.serialised)),
            batches,
        )

    return df.withColumn("decoded", decode_udf("token_ids"))


def _build_encoder(
    processor: SentencePieceProcessor, pre_tokeniser: PreTokeniser
) -> Callable[[list[str]], pa.Array]:
    cache = {}

    def encode_pre_tokens(pre_token_lists: list[list[str]]) -> list[bytes]:
        if len(cache) > _MAX_CACHE_SIZE:
            cache.clear()
        if cache_misses := list(
            set(chain.from_iterable(pre_token_lists)).difference(cache)
        ):
            encoded = processor.encode(
                [_bytes_to_unicode(pre_token.encode()) for pre_token in cache_misses],
                num_threads=1,
            )
            cache.update(
                zip(cache_misses, (array("i", ids).tobytes() for ids in encoded))
            )
        return [
            b"".join(map(cache.__getitem__, pre_tokens))
            for pre_tokens in pre_token_lists
        ]

    def encode_in_chunks(text: str) -> bytes:
        pre_tokens = pre_tokeniser.one_by_one(text)
        chunks = iter(lambda: list(islice(pre_tokens, _PRE_TOKEN_BATCH_SIZE)), [])
        return b"".join(encode_pre_tokens([chunk])[0] for chunk in chunks)

    def encode_texts(texts: list[str]) -> pa.Array:
        encoded_short_texts = iter(
            encode_pre_tokens(
                [
                    pre_tokeniser.split(text)
                    for text in texts
                    if len(text) <= SLICE_BYTES
                ]
            )
        )
        packed_ids = [
            (
                next(encoded_short_texts)
                if len(text) <= SLICE_BYTES
                else encode_in_chunks(text)
            )
            for text in texts
        ]
        offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    return encode_texts


def _build_decoder(processor: SentencePieceProcessor) -> Callable[[pa.Array], pa.Array]:
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    tokens = pa.array(
        [
            (
                None
                if piece[0] == "<"
                else piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            )
            for piece in pieces
        ]
    )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, tokens.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )

    return decode_ids


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
