"""Encoding texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

from shoplens.llm.bpe import byte_letters

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def token_bytes(vocabulary: str) -> dict[int, bytes]:
    """The bytes of every ordinary token of a vocabulary, given as the text of its file."""
    spec = json.loads(vocabulary)
    special = {t["content"] for t in spec["added_tokens"]}
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    return {i: bytes(byte_of[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}


def encoder(vocabulary: str, special: bool) -> Callable[[str], list[int]]:
    """A function from a text to its token ids.

    With ``special`` the strings of special tokens stand for these tokens,
    else they are ordinary text.
    """
    names = {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"]} if special else {}
    ranks = {token: i for i, token in token_bytes(vocabulary).items()}
    fast = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=names)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:  # it cannot split white space of about a million characters in a row
            slow = Tokenizer.from_str(vocabulary)
            slow.encode_special_tokens = not special
            return slow.encode(text, add_special_tokens=False).ids

    return encode
