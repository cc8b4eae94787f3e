"""Splitting text for byte-level BPE and remembering the ids of each piece.

``PRE_TOKEN`` is the split pattern of the byte-level BPE vocabularies. Every
match of it lies within one run of white space followed by one run of other
characters, so a text may first be cut into such runs ("chunks") with a much
cheaper pattern. Words repeat, so the ids of a chunk are looked up in a
dictionary of bounded size and only new chunks are encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The characters with the Unicode property White_Space; Python's own \s has four more.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
CHUNK = re.compile(rf"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

MAX_CHUNKS = 700_000
MAX_KEPT_CHARS = 64


class ChunkCodes(dict):
    """Chunk -> its ids as little-endian unsigned 32-bit integers, filled on first use.

    The dictionary is emptied when it holds ``MAX_CHUNKS`` entries, and long
    chunks are never kept, which bounds a worker's memory whatever the corpus.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, chunk: str) -> bytes:
        code = self._encode(chunk)
        if len(chunk) <= MAX_KEPT_CHARS:
            if len(self) >= MAX_CHUNKS:
                self.clear()
            self[chunk] = code
        return code

    def text(self, text: str | None) -> bytes:
        """The ids of a whole text, packed; a null text has none."""
        return b"".join(map(self.__getitem__, CHUNK.findall(text))) if text else b""


def ship_file(df: DataFrame, path: str) -> str:
    """Send a small vocabulary file to every executor; returns the name to pass to ``SparkFiles.get``."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]
