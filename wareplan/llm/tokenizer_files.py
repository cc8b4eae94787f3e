"""Byte-level BPE tokenizers read from a tokenizer file."""

from __future__ import annotations

import json
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

from .byte_bpe import byte_characters
from .chunks import PRE_TOKEN


def byte_level_encoder(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """A function from text to ids without special tokens, and the bytes of every id (none for special tokens).

    Where the file's merges are in the order of their ids, ids are ranks, and
    tiktoken gives the same ids at a fifth of the cost. Other files are left to
    the tokenizer itself.
    """
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    model, splitter = content["model"], content["pre_tokenizer"] or {}
    values = {c: b for b, c in enumerate(byte_characters())}
    spelled = lambda entry: bytes(values[c] for c in entry)
    size = max([*model["vocab"].values(), *(t["id"] for t in content["added_tokens"])]) + 1
    entries = [b""] * size
    for entry, i in model["vocab"].items():
        if all(c in values for c in entry):
            entries[i] = spelled(entry)
    merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
    by_rank = (len(model["vocab"]) == 256 + len(merged) and all(model["vocab"].get(m) == 256 + i for i, m in enumerate(merged))
               and splitter == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
               and not content["normalizer"] and not model.get("ignore_merges"))
    if by_rank:
        ranks = {spelled(entry): i for entry, i in model["vocab"].items()}
        return tiktoken.Encoding("file", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, entries
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids, entries
