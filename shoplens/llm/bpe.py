"""Byte-pair encoding and decoding with word-end vocabularies.

A word's adjacent symbol pairs are the leaves of a segment tree that holds
merge ranks.  The root names the leftmost pair of lowest rank; merging it
changes three leaves and their ancestors.  A word is done when no leaf holds a
rank.  Short words are merged many at a time, one array row per word; long
ones walk a tree of their own.  Each task keeps the words it has encoded.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shoplens.llm.columns import task_column

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+|\n"
LONGEST_BATCHED = 64
KNOWN_WORDS = 300_000  # words a task remembers before it starts afresh
SEPARATORS = "\x1c\x1d\x1e\x1f"  # str.split() takes these for white space, the vocabulary does not
NO_PAIR = np.int32(2**31 - 1)


@dataclass
class Vocabulary:
    """Tokens, merge rules and special tokens of a word-end BPE file."""

    tokens: list[str]
    inner: np.ndarray  # symbol of each byte inside a word
    final: np.ndarray  # symbol of each byte that ends a word
    pairs: np.ndarray  # mergeable pairs as left * len(tokens) + right, ascending
    ranks: np.ndarray  # rank of each of ``pairs``
    merged: np.ndarray  # symbol that the merge of each rank makes
    special: dict[str, int]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the rest take the letters
    from code point 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_vocabulary(path: str, word_end: str = "</w>") -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = {i: t for t, i in (ids | special).items()}
    tokens = [names.get(i, "") for i in range(max(names) + 1)]
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    pairs = np.array([ids[a] * len(tokens) + ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs, kind="stable")
    letters = byte_letters()
    return Vocabulary(
        tokens=tokens,
        inner=np.array([ids[c] for c in letters], np.int32),
        final=np.array([ids[c + word_end] for c in letters], np.int32),
        pairs=pairs[order],
        ranks=order.astype(np.int32),
        merged=np.array([ids[a + b] for a, b in merges], np.int32),
        special=special,
    )


def merge_short(words: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words of at most ``LONGEST_BATCHED`` bytes: all in one array, and how many each has."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    symbols = np.full((len(words), LONGEST_BATCHED), -1, np.int32)
    size = 2
    while size <= LONGEST_BATCHED:
        chosen = np.flatnonzero((lengths <= size) & (lengths > (size // 2 if size > 2 else 0)))
        if len(chosen):
            symbols[chosen, :size] = _merge_rows([words[i] for i in chosen], lengths[chosen], size, v)
        size *= 2
    kept = symbols >= 0
    return symbols[kept], kept.sum(1)


def _merge_rows(words: list[bytes], lengths: np.ndarray, size: int, v: Vocabulary) -> np.ndarray:
    """Symbols left in each row of ``size`` places after all merges; -1 where a place is empty."""
    n = len(words)
    places = np.arange(size)
    used = places < lengths[:, None]
    text = np.frombuffer(b"".join(words), np.uint8)
    symbols = np.full((n, size + 1), -1, np.int32)  # the last column is the end of every row
    symbols[:, :size][used] = v.inner[text]
    ends = np.cumsum(lengths) - 1
    symbols[np.arange(n), lengths - 1] = v.final[text[ends]]
    after = np.where(places + 1 < lengths[:, None], places + 1, size).astype(np.int32)
    before = np.tile((places - 1).astype(np.int32), (n, 1))
    before = np.concatenate([before, np.zeros((n, 1), np.int32)], 1)

    def leaf(left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * len(v.tokens) + right
        at = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
        found = (v.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, v.ranks[at] * size + place, NO_PAIR)

    tree = np.full((n, 2 * size), NO_PAIR, np.int32)
    tree[:, size:] = leaf(symbols[:, :size], np.take_along_axis(symbols, after, 1), places)
    level = size // 2
    while level:
        tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        level //= 2
    rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while len(rows):
        best = tree[rows, 1]
        left = best % size
        right = after[rows, left]
        follower = after[rows, right]
        symbols[rows, left] = v.merged[best // size]
        symbols[rows, right] = -1
        after[rows, left] = follower
        before[rows, follower] = left
        earlier = before[rows, left]
        first = earlier < 0
        earlier = np.where(first, left, earlier)
        tree[rows, size + right] = NO_PAIR
        tree[rows, size + left] = leaf(symbols[rows, left], symbols[rows, follower], left)
        tree[rows, size + earlier] = leaf(symbols[rows, earlier], symbols[rows, after[rows, earlier]], earlier)
        nodes = [size + left, size + right, size + earlier]
        for _ in range(size.bit_length() - 1):
            nodes = [node >> 1 for node in nodes]
            for node in nodes:
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        rows = rows[tree[rows, 1] != NO_PAIR]
    return symbols[:, :size]


def merge_long(word: bytes, v: Vocabulary, rank_of: dict[int, int]) -> np.ndarray:
    """Token ids of one word of any length, by the same tree in plain lists."""
    n, width, none = len(word), len(v.tokens), int(NO_PAIR) << 32
    symbols = v.inner[np.frombuffer(word, np.uint8)].tolist()
    symbols[-1] = int(v.final[word[-1]])
    size = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 1)), list(range(-1, n))

    def leaf(i: int) -> int:
        rank = rank_of.get(symbols[i] * width + symbols[after[i]]) if after[i] < n else None
        return none if rank is None else (rank << 32) + i

    tree = [none] * (2 * size)
    tree[size : size + n] = [leaf(i) for i in range(n)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] != none:
        rank, left = tree[1] >> 32, tree[1] & 0xFFFFFFFF
        right = after[left]
        symbols[left], symbols[right] = int(v.merged[rank]), -1
        after[left] = after[right]
        before[after[left]] = left
        changed = {left: leaf(left), right: none}
        if before[left] >= 0:
            changed[before[left]] = leaf(before[left])
        for place, value in changed.items():
            node = size + place
            tree[node] = value
            while node > 1:
                node >>= 1
                low = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == low:
                    break
                tree[node] = low
    return np.array([s for s in symbols if s >= 0], np.int32)


class TokenStore:
    """Token ids of strings, all in one array."""

    def __init__(self):
        self.place: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def add(self, keys: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.place.update(zip(keys, range(len(self.place), len(self.place) + len(keys))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def gather(self, strings: list[str], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive groups of ``counts`` strings: all in one array, and how many each group has."""
        places = np.fromiter(map(self.place.__getitem__, strings), np.int64, len(strings))
        lengths = self.lengths[places]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[places] - ends + lengths, lengths) + np.arange(lengths.sum())]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(bounds)


class Encoder:
    """Turns texts into token ids, remembering the tokens of the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.pattern = regex.compile(WORD_PATTERN)
        self.spaces = regex.compile(r"\p{White_Space}+")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self.rank_of: dict[int, int] = {}
        self.forget()

    def forget(self) -> None:
        self.words, self.pieces = TokenStore(), TokenStore()
        special = self.v.special
        self.pieces.add(list(special), np.array(list(special.values()), np.int32), np.ones(len(special), np.int64))
        self.pieces.add(["\n"], np.zeros(0, np.int32), np.zeros(1, np.int64))

    def split(self, text: str | None) -> list[str]:
        """What stands between white space; no token reaches across it."""
        if not text:
            return []
        if any(c in text for c in SEPARATORS):
            return [w for w in self.spaces.split(text) if w]
        return text.split()

    def cut(self, lines: str) -> list[str]:
        """Special tokens as they stand, other pieces in lower case, and line ends."""
        found = []
        for i, part in enumerate(self.specials.split(lines) if "<|" in lines else [lines]):
            # a final sigma is lower-cased like any other
            lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found += [part] if i % 2 else self.pattern.findall(lower)
        return found

    def learn(self, words: list[str]) -> None:
        cut = self.cut("\n".join(words) + "\n")
        new = set(cut) - self.pieces.place.keys()
        encoded = {p: p.encode() for p in new}
        short = [p for p, b in encoded.items() if len(b) <= LONGEST_BATCHED]
        if short:
            self.pieces.add(short, *merge_short([encoded[p] for p in short], self.v))
        for p in new.difference(short):
            if not self.rank_of:
                self.rank_of = dict(zip(self.v.pairs.tolist(), self.v.ranks.tolist()))
            ids = merge_long(encoded[p], self.v, self.rank_of)
            self.pieces.add([p], ids, np.array([len(ids)]))
        ends = np.flatnonzero(np.fromiter(map("\n".__eq__, cut), bool, len(cut)))
        self.words.add(words, *self.pieces.gather(cut, np.diff(ends, prepend=-1)))

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self.words.place) > KNOWN_WORDS:
            self.forget()
        words = list(map(self.split, texts.to_pylist()))
        flat = list(chain.from_iterable(words))
        new = set(flat) - self.words.place.keys()
        if new:
            self.learn(list(new))
        ids, lengths = self.words.gather(flat, np.fromiter(map(len, words), np.int64, len(words)))
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Token ids of each text as an array of ints; null and empty texts give an empty array."""

    def make() -> Callable[[pa.Array], pa.Array]:
        return Encoder(vocabulary)

    return task_column(make, ArrayType(IntegerType()))(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The tokens that ``ids`` name, joined by single spaces, special tokens included.

    Vocabularies of this kind have no rule for putting words back together, so
    word ends stay visible.  An empty array gives an empty text, null gives null.
    """
    ids = F.col(ids) if isinstance(ids, str) else ids
    names = F.split(F.lit(" ".join(vocabulary.tokens)), " ")
    return F.when(ids.isNotNull(), F.array_join(F.transform(ids, lambda i: F.get(names, i)), " "))
