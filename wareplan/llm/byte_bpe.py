"""Byte-level BPE by a sentencepiece model built from a rank file.

A rank file lists byte strings in merge order. ``model_bytes`` writes the
sentencepiece model itself: each byte string becomes a piece spelled with one
printable character per byte, scored by its negative rank, with identity
normalisation. sentencepiece merges the neighbouring pair with the highest
score first, which is the lowest rank first, so its pieces are those of
byte-level BPE. Text is split into pre-tokens and each one is encoded on its
own; decoding maps ids back to their byte strings.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from .chunks import PRE_TOKEN, ChunkCodes, ship_file

UNKNOWN = "⁇"
_PRE_TOKEN = regex.compile(PRE_TOKEN)


def byte_characters() -> list[str]:
    """One printable, non-space character for each byte value.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


_SPELL = {b: c for b, c in enumerate(byte_characters())}


def spelled(data: bytes) -> str:
    return data.decode("latin-1").translate(_SPELL)


def read_ranks(data: bytes) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank per line), in rank order; ranks must be 0, 1, 2, ..."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, data.splitlines()))
    if [r for r, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ``i`` is ``tokens[i]``; the unknown piece comes last."""
    pieces = [_message(1, _message(1, spelled(t).encode()) + b"\x15" + struct.pack("<f", -float(rank)))
              for rank, t in enumerate(tokens)]
    pieces.append(_message(1, _message(1, UNKNOWN.encode()) + b"\x15" + struct.pack("<f", 0.0) + _number(3, 2)))
    bpe = _number(3, 2)
    trainer = _message(2, bpe + _number(4, len(pieces)) + _number(40, len(tokens)))
    identity = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return b"".join(pieces) + trainer + identity


class ByteBpe:
    """Encodes texts to packed ids and decodes packed ids to bytes."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self._codes = ChunkCodes(self._encode_chunk)
        self.encode = self._codes.text

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for pre_token in _PRE_TOKEN.findall(chunk):
            ids += self._model.EncodeAsIds(spelled(pre_token.encode()))
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def _bpe(name: str) -> ByteBpe:
    with open(SparkFiles.get(name), "rb") as f:
        return ByteBpe(read_ranks(f.read()))


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, ids array<int>`` of each row: its whole text in byte-level BPE ids. A null text is empty."""
    name = ship_file(docs, ranks_path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _bpe(name)
        for batch in batches:
            yield pd.DataFrame({key: batch[key],
                                "ids": [np.frombuffer(bpe.encode(t), "<u4").astype("i4") for t in batch[text]]})

    return docs.select(key, text).mapInPandas(encode, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str, ids: str = "ids", key: str = "doc_id") -> DataFrame:
    """``key, data binary`` of each row of ids: the bytes they stand for. Null ids decode to no bytes."""
    name = ship_file(encoded, ranks_path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _bpe(name)
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "data": [bpe.decode(np.asarray(i, "<u4").tobytes()) if i is not None
                                                          else b"" for i in batch[ids]]})

    return encoded.select(key, ids).mapInPandas(decode, f"`{key}` {encoded.schema[key].dataType.simpleString()}, data binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode its ids again, and return digests of both.

    Columns: ``doc_id``, ``n_tokens`` long, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded bytes), both lowercase hex. One row per input row, in one pass:
    ids never leave the task that made them. A null text is empty (0 tokens).
    """
    name = ship_file(docs, ranks_path)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _bpe(name)
        for batch in batches:
            codes = [bpe.encode(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_tokens": [len(c) // 4 for c in codes],
                "ids_sha256": [hashlib.sha256(c).hexdigest() for c in codes],
                "decoded_sha256": [hashlib.sha256(bpe.decode(c)).hexdigest() for c in codes],
            }, dtype=object)

    return docs.select("doc_id", "text").mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
