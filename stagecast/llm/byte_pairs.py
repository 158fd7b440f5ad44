"""Byte-level byte-pair encoding from a vocabulary in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json

import tiktoken

# The usual split of text before its bytes are paired: endings, words, numbers, signs and white space.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def bytes_of_symbols() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 characters as themselves and the other bytes as characters from U+0100 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_ranks(vocabulary_file: str) -> dict[bytes, int]:
    """Token bytes to ids. An id must also tell when its token is merged, as in vocabularies whose ids follow their merges."""
    with open(vocabulary_file, encoding="utf-8") as file:
        model = json.load(file)["model"]
    symbols = bytes_of_symbols()
    ids = model["vocab"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{vocabulary_file}: the ids don't follow the order of the merges")
    return {bytes(symbols[c] for c in token): i for token, i in ids.items()}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """An encoder without special tokens: their strings are ordinary text."""
    return tiktoken.Encoding("byte pairs", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})
