"""Phrases whose words stand together more often than apart.

Counting every run of words exactly would keep millions that occur once.  So
texts are read twice.  The first time each run of words is a hash, and the
hashes of one partition are counted in Misra-Gries summaries, which merge
without losing their guarantee: with more counters than the partition's
occurrences divided by a threshold, every run that reaches the threshold
survives.  The second time the survivors alone are written out and counted,
now exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import ASCII_UPPER, made_from, pack, rows_of, unpack
from shoplens.sources.sinks import saved

LONGEST = 4  # words in a phrase
UNKNOWN = "und"  # the language of texts without one
BLOCK_WORDS = 1 << 20  # words whose runs are counted at once
SLICE_BYTES = 1 << 20  # a longer text is read in slices that end where a piece ends
PARTITION_BYTES = 1 << 24  # how much text there is for each partition of hashes
MOST_PARTITIONS = 1 << 14
HASH_BITS = 40
FILTER_BITS = 28  # the second reading knows survivors by so many bits of their hash: 32 MB, whatever the corpus
SUMMARY = "part int, occurrences long, hashes binary, counts binary"
COUNTED = "lang string, words int, phrase string, n long"

PIECE_END = b"."  # stands for every character that ends a piece
LETTERS = bytes.maketrans(ASCII_UPPER.encode() + b",;:!?\n\x0b\x0c\r", ASCII_UPPER.lower().encode() + PIECE_END * 9)


class Vocabulary(dict):
    """Numbers for the words of one language; new words get the next number of the block."""

    def __init__(self, lang: str, known: list[tuple[str, bytes]]) -> None:
        super().__init__({PIECE_END: 0})
        self.lang, self.known = lang, known

    def __missing__(self, word: bytes) -> int:
        self.known.append((self.lang, word))
        self[word] = len(self.known) - 1
        return self[word]


class Block:
    """Texts as one array of word numbers; 0 ends a piece."""

    def __init__(self) -> None:
        self.known = [("", PIECE_END)]
        self.vocabularies: dict[str, Vocabulary] = {}
        self.parts = [np.zeros(1, np.int64)]
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        vocabulary = self.vocabularies.setdefault(lang, Vocabulary(lang, self.known))
        words = [*text.replace(PIECE_END, b" . ").split(), PIECE_END]  # only spaces and tabs are left to split at
        self.parts.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def words(self) -> np.ndarray:
        return np.concatenate(self.parts)

    def hashes(self) -> np.ndarray:
        seeds = {lang: xxhash.xxh32_intdigest(lang) for lang in self.vocabularies}
        return np.array([0, *(xxhash.xxh64_intdigest(word, seeds[lang]) for lang, word in self.known[1:])], np.uint64)


def slices(text: str) -> Iterator[bytes]:
    """A text in lower case, cut where pieces end if it is long."""
    letters, start = text.encode().translate(LETTERS), 0
    while len(letters) - start > SLICE_BYTES:
        end = letters.rfind(PIECE_END, start, start + SLICE_BYTES)
        if end < 0:
            end = letters.find(PIECE_END, start + SLICE_BYTES)
        if end < 0:
            break
        yield letters[start:end]
        start = end + 1
    yield letters[start:]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Rows ``(lang, text)`` gathered up to ``BLOCK_WORDS``."""
    block = Block()
    for row in rows_of(batches):
        for part in slices(row["text"] or ""):
            block.add(UNKNOWN if row["lang"] is None else row["lang"], part)
            if block.size >= BLOCK_WORDS:
                yield block
                block = Block()
    yield block


def longer(words: np.ndarray, single: np.ndarray, starts: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which runs of ``n`` words go on within their piece, and where these start and their hashes with the next word."""
    going = words[starts + n] != 0
    starts, hashes = starts[going], hashes[going]
    return going, starts, (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + single[starts + n]


def summarised(block: Block, parts: int) -> Iterator[dict]:
    """For each partition, how many runs of words a block has and a summary of them, which here is still exact."""
    words, single = block.words(), block.hashes()[block.words()]
    starts = np.flatnonzero(words)
    hashes, every = single[starts], []
    for n in range(1, LONGEST + 1):
        every.append(hashes >> np.uint64(64 - HASH_BITS))
        _, starts, hashes = longer(words, single, starts, hashes, n)
    keys, counts = np.unique(np.concatenate(every).view(np.int64), return_counts=True)
    cuts = np.searchsorted(keys, [-(-(part << HASH_BITS) // parts) for part in range(parts + 1)])
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[part], cuts[part + 1])
        yield {"part": part, "occurrences": int(counts[own].sum())}
        yield {"part": part, "hashes": pack(keys[own]), "counts": pack(counts[own])}


class Summary:
    """Misra-Gries counters.  No count is more than ``lost`` too low, and none too high."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.lost = capacity, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        if sum(len(k) for k, _ in self.parts) > 2 * self.capacity + BLOCK_WORDS:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(c) for c in zip(*self.parts))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        if len(keys) > self.capacity:  # takes the same from more than capacity counters, so this cannot go on for long
            taken = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.lost += taken
            keys, counts = keys[counts > taken], counts[counts > taken] - taken
        self.parts = [(keys, counts)]
        return keys, counts

    def reaching(self, least: int) -> np.ndarray:
        keys, counts = self.merge()
        return keys[counts + self.lost >= least]


def survivors(rows: Iterator[dict], least: int) -> Iterator[dict]:
    """Filter bits of all runs of words that may occur ``least`` times; a partition's numbers of runs come first."""
    for _, of_part in groupby(rows, itemgetter("part")):
        occurrences, summary = 0, None
        for row in of_part:
            if row["hashes"] is None:
                occurrences += row["occurrences"]
                continue
            summary = summary or Summary(occurrences // least)
            summary.add(unpack(row["hashes"]), unpack(row["counts"]))
        yield {"bits": pack(np.unique(summary.reaching(least) >> (HASH_BITS - FILTER_BITS)))}


def counted(block: Block, kept: np.ndarray) -> Iterator[dict]:
    """Exact counts of a block's runs of words that the filter lets through, and of all words of a language as ``words`` 0."""
    words, single = block.words(), block.hashes()[block.words()]
    langs = {lang: i for i, lang in enumerate(block.vocabularies)}
    lang_of = np.array([langs.get(lang, len(langs)) for lang, _ in block.known])
    totals = np.bincount(lang_of[words[words > 0]], minlength=len(langs))
    yield from ({"lang": lang, "words": 0, "phrase": "", "n": int(totals[i])} for lang, i in langs.items())

    starts = np.flatnonzero(words)
    hashes, same = single[starts], words[starts]
    for n in range(1, LONGEST + 1):
        bit = hashes >> np.uint64(64 - FILTER_BITS)
        through = (kept[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        starts, hashes, same = starts[through], hashes[through], same[through]
        _, first, same, found = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
        for start, count in zip(starts[first].tolist(), found.tolist()):
            run = [block.known[w] for w in words[start : start + n].tolist()]
            yield {"lang": run[0][0], "words": n, "phrase": b" ".join([word for _, word in run]).decode(), "n": count}
        going, starts, hashes = longer(words, single, starts, hashes, n)
        same = same[going] * len(block.known) + words[starts + n]  # equal for equal runs only


def frequent_phrases(documents: DataFrame, least: int) -> DataFrame:
    """``(lang, words, phrase, n)``: exact counts of all runs of 1 to ``LONGEST`` words that occur ``least`` times.

    ``documents`` has the columns ``(lang, text)``.  Rows of 0 words count all
    words of a language.  A null text is empty; texts without a language share
    ``UNKNOWN``.
    """
    documents, context = documents.toDF("lang", "text"), documents.sparkSession.sparkContext
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(max(size // PARTITION_BYTES, 1), MOST_PARTITIONS)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (row for block in blocks(batches) for row in summarised(block, parts))

    by_part = made_from(documents, summarise, SUMMARY, at_once=64).repartition("part")
    by_part = by_part.sortWithinPartitions("part", F.col("hashes").isNotNull())
    selected = made_from(by_part, lambda batches: survivors(rows_of(batches), least), "bits binary", at_once=1)
    kept = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in selected.toLocalIterator():  # never more bits than the filter has
        bits = unpack(row.bits)
        np.bitwise_or.at(kept, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
    shared = context.broadcast(kept)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (row for block in blocks(batches) for row in counted(block, shared.value))

    phrases = made_from(documents, count, COUNTED, at_once=1 << 13).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return phrases.where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(documents: DataFrame, least: int, inside: int) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` for phrases of 2 to ``LONGEST`` words that occur ``a >= least`` times.

    Of all places to cut a phrase in two, that with the lowest ``score``
    counts, then the first: two million times ``a`` over the occurrences of
    both parts, ``l + r``, rounded down.  A phrase goes if a longer one around
    it has at least ``inside`` percent of its occurrences.
    """
    return scored(saved(frequent_phrases(documents, least)), inside)


def scored(counts: DataFrame, inside: int) -> DataFrame:
    """Scores from the exact counts ``(lang, words, phrase, n)`` of all frequent runs of words."""
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = saved(
        phrases.select("*", cut)
        .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
    )
    parts = counts.where("words > 0")
    left, right = (parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)) for part, n in (("first", "l"), ("rest", "r")))
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) + r)").alias("score")
    lowest = (
        cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    )  # fmt: off
    # the next longer phrases around one are enough, since those around them occur no more often
    around = cuts.where("words > 2 AND k = words - 1").select("lang", F.col("first").alias("phrase"), "a").union(
        cuts.where("words > 2 AND k = 1").select("lang", "rest", "a")
    )
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * inside, F.lit(True)))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
