"""Byte-level token ids from a tokenizer's JSON description."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
LONG_SPACE = re.compile(r"\s\s")


def _bytes_of() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Encodes with the vocabulary of ``description`` (a tokenizer.json text); a special token written out in a text gets its own id."""

    def __init__(self, description: str):
        spec, byte = json.loads(description), _bytes_of()
        special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
        make = lambda name, space: tiktoken.Encoding(name, pat_str=SPLIT + space, mergeable_ranks=ranks, special_tokens=special)
        # Without longer white space the split needs no look-ahead, which is much faster.
        self.plain, self.spaced = make("plain", r"\s"), make("spaced", r"\s+(?!\S)|\s+")

    def __call__(self, text: str) -> np.ndarray:
        encoding = self.spaced if LONG_SPACE.search(text) else self.plain
        return encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def encoder(description: str) -> ByteEncoder:
    """One encoder for each process."""
    return ByteEncoder(description)
