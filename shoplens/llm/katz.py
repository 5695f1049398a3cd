"""Scoring texts by an n-gram language model with Katz backoff.

Runs of words seen in the training texts keep Good-Turing discounted shares of
the words before them; what the discounts free goes to all other words in
proportion to the model of the next shorter runs, so every distribution sums to
one.  Texts are gathered into blocks.  A block sends each of its different runs
once to the partition of the count table that holds it, all runs for one
partition packed into one row, and gets the counts back in the same order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import made_from, pack, rows_of, unpack
from shoplens.sources.sinks import saved

START, END = 0, 1  # numbers and hashes of a text's start and end
FIRST, SHARED = 1, 2  # lowest bits of the counts that a block gets back
DISCOUNTED = 5  # counts above this are trusted as they are
BLOCK_WORDS = 1 << 21
PARTITION_WORDS, MOST_PARTITIONS = 1 << 21, 1 << 14

BLOCK = "block long, n int, documents array<struct<doc_id: {}, trained: boolean, size: long>>, hashes binary, chain binary, words long"
COUNTS = "part int, n int, block long, hashes binary, counts binary"
COUNTED = "block long, n int, part int, counts binary, seen array<long>"
CONTEXTS = "part int, n int, block long, hashes binary, counts binary, kept binary, lower binary"
WEIGHTS = "block long, n int, part int, weights binary"
SCORED = "doc_id {}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def squeezed(values: np.ndarray) -> bytes:
    """Numbers in any order as compressed bytes, all first bytes first."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(planes).tobytes())


def restored(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Numbers(dict):
    """Gives every new word the next number."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Texts as chains of word numbers from ``START`` to ``END``, gathered until they have ``BLOCK_WORDS``."""
    task = TaskContext.get().partitionId() << 32

    def block() -> dict:
        hashes = np.array([START, END, *map(xxhash.xxh64_intdigest, list(numbers)[2:])], np.uint64)
        chain = np.concatenate(chains)
        return {"block": task, "n": -1, "documents": documents, "hashes": squeezed(hashes), "chain": squeezed(chain), "words": len(chain)}

    numbers, documents, chains, size = Numbers({None: START, b"": END}), [], [], 0
    for row in rows_of(batches):
        words = [None, *(row["text"] or "").encode().lower().split(), b""]
        chains.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        documents.append({"doc_id": row["doc_id"], "trained": row["trained"], "size": len(words)})
        size += len(words)
        if size >= BLOCK_WORDS:
            yield block()
            task += 1
            numbers, documents, chains, size = Numbers({None: START, b"": END}), [], [], 0
    if documents:
        yield block()


@dataclass
class Runs:
    """The different runs of one length in a block, by rising hash."""

    hashes: np.ndarray
    places: np.ndarray  # of the last word of one occurrence
    trained: np.ndarray  # occurrences in this block's training texts
    of: np.ndarray  # for each place of the block, the run that ends there; meaningless where the text is too short


def runs_of(row: dict, order: int) -> list[Runs]:
    """The runs of 1 to ``order`` words; none reaches beyond the start of its text."""
    single = restored(row["hashes"], np.uint64)[restored(row["chain"], np.int32)]
    sizes = np.array([d["size"] for d in row["documents"]])
    trained = np.repeat([d["trained"] for d in row["documents"]], sizes)
    at = np.arange(len(single)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found, run = [], single
    for n in range(order):
        if n:
            before = np.roll(run, 1)
            run = (before ^ before >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + single
        places = np.flatnonzero(at >= n)
        places = places[np.argsort(run[places])]
        ranked = run[places]
        new = np.diff(ranked, prepend=~ranked[:1]) != 0
        of = np.zeros(len(single), np.int32)
        of[places] = np.cumsum(new) - 1
        counts = np.bincount(of[places[trained[places]]], minlength=np.count_nonzero(new))
        found.append(Runs(ranked[new], places[new].astype(np.int32), counts, of))
    return found


def by_part(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The partitions that hold some of the rising ``hashes``, and which."""
    cuts = np.searchsorted(hashes, np.array([(part << 64) // parts for part in range(parts)], np.uint64))
    cuts = np.append(cuts, len(hashes))
    return ((part, slice(cuts[part], cuts[part + 1])) for part in np.flatnonzero(np.diff(cuts)).tolist())


def merged(rows: Iterator[dict]) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """What all blocks sent to one partition for one length: rows, their ends, different hashes, each entry's hash, its count."""
    for _, same in groupby(rows, itemgetter("part", "n")):
        sent = list(same)
        parts = [unpack(row["hashes"]) for row in sent]
        hashes, of = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.concatenate([restored(row["counts"], np.int64) for row in sent])
        yield sent, np.cumsum([len(part) for part in parts])[:-1], hashes, of, counts


def totals(rows: Iterator[dict]) -> Iterator[dict]:
    """Corpus-wide counts for each block, times four, plus ``FIRST`` in the first block that trains on the run and ``SHARED`` if several have it.

    A row without a block says how many runs occur in all, how many
    different ones, and how many of these once, twice and so on.
    """
    for sent, ends, hashes, of, counts in merged(rows):
        total = np.zeros(len(hashes), np.int64)
        np.add.at(total, of, counts)
        holders = np.flatnonzero(counts)
        flags = np.where(np.bincount(of)[of] > 1, SHARED, 0)
        flags[holders[np.unique(of[holders], return_index=True)[1]]] += FIRST
        n = sent[0]["n"]
        for row, own in zip(sent, np.split(4 * total[of] + flags, ends)):
            yield {"block": row["block"], "n": n, "part": row["part"], "counts": squeezed(own)}
        seen = total[(total > 0) & ((hashes != START) | (n > 0))]
        counts_of_counts = np.bincount(np.minimum(seen, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1]
        yield {"n": n, "seen": [int(seen.sum()), len(seen), *counts_of_counts.tolist()]}


def backoff(counts: np.ndarray, kept: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Weights of the shorter runs' model after contexts that occur ``counts`` times.

    ``kept`` is what the discounts leave of the words seen after a context,
    ``lower`` these words' probability in the shorter model.  A weight is
    negative where no discount applies; an occurrence is then added for new words.
    """
    full = counts - kept < 1e-9
    room = counts + full
    return np.where(full, -1, 1) * (room - kept) / np.maximum(room, 1) / np.maximum(1 - lower, 1e-12)


def weights(rows: Iterator[dict]) -> Iterator[dict]:
    """Backoff weights for each block, of the contexts it shares with others."""
    for sent, ends, hashes, of, counts in merged(rows):
        kept, lower = (np.bincount(of, np.concatenate([restored(row[c], np.float64) for row in sent]), len(hashes)) for c in ("kept", "lower"))
        for row, own in zip(sent, np.split(backoff(counts, kept[of], lower[of]), ends)):
            yield {"block": row["block"], "n": row["n"], "part": row["part"], "weights": squeezed(own)}


class Model:
    """What all tasks know of the training texts: sizes and Good-Turing discounts for each length."""

    def __init__(self, seen: dict[int, list[int]], order: int) -> None:
        nothing = [0] * (DISCOUNTED + 3)
        self.total, self.vocabulary = seen.get(0, nothing)[:2]
        self.factors = np.array([self.discounts([0, *seen.get(n, nothing)[2:]]) for n in range(order)])
        of_count = np.array(seen.get(0, nothing)[2:-1])
        mass = self.total - float((of_count * np.arange(1, DISCOUNTED + 1) * (1 - self.factors[0, 1:-1])).sum())
        self.size = self.total + 1 if self.total - mass < 1 else self.total  # leaves room for an unseen word in any case
        self.unseen = (self.size - mass) / self.size

    @staticmethod
    def discounts(found: list[int]) -> list[float]:
        """What is left of counts 0, 1 and so on; all of it where the counts of counts are too uneven."""
        tail = (DISCOUNTED + 1) * found[DISCOUNTED + 1] / max(found[1], 1)
        factors = [1.0] * (DISCOUNTED + 2)
        for r in range(1, DISCOUNTED + 1):
            if found[r] and tail < 1:
                factor = ((r + 1) * found[r + 1] / (r * found[r]) - tail) / (1 - tail)
                factors[r] = factor if 0 < factor < 1 else 1.0
        return factors

    def kept(self, counts: np.ndarray, n: int) -> np.ndarray:
        return counts * self.factors[n][np.minimum(counts, DISCOUNTED + 1)]


class Block:
    """A block with the counts of its runs.  ``p`` is each word's probability by the runs taken in so far."""

    def __init__(self, rows: Iterator[dict], order: int, model: Model) -> None:
        self.row, self.model = next(rows), model
        answers = defaultdict(list)
        for row in rows:
            if row["counts"]:
                answers["counts", row["n"]].append(restored(row["counts"], np.int64))
            else:
                answers["weights", row["n"]].append(restored(row["weights"], np.float64))
        self.runs, self.answers = runs_of(self.row, order), answers
        self.flags = [np.concatenate(answers["counts", n] or [np.zeros(0, np.int64)]) for n in range(order)]
        self.counts = [flags >> 2 for flags in self.flags]
        counts = self.counts[0]
        self.p = np.where(counts > 0, model.kept(counts, 0) / model.size, model.unseen)[self.runs[0].of]

    def contexts(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of all contexts of ``n`` words: counts, ``kept`` and ``lower`` of the runs this block answers for, and which are shared."""
        context, longer = self.runs[n - 1], self.runs[n]
        first = np.flatnonzero(self.flags[n] & FIRST)
        places, size = longer.places[first], len(context.hashes)
        before = context.of[places - 1]
        kept = np.bincount(before, self.model.kept(self.counts[n][first], n), size)
        counts, shared = self.counts[n - 1], self.flags[n - 1] & SHARED > 0
        return counts, kept, np.bincount(before, self.p[places], size), shared & (counts > 0)

    def lengthen(self, n: int) -> None:
        """Take in the runs of ``n + 1`` words."""
        counts, kept, lower, shared = self.contexts(n)
        weight = np.where(counts > 0, backoff(counts, kept, lower), 1.0)
        weight[shared] = np.concatenate(self.answers["weights", n] or [np.zeros(0)])
        places = np.flatnonzero(self.reach() >= n)
        before, found = self.runs[n - 1].of[places - 1], self.counts[n][self.runs[n].of[places]]
        room = np.maximum(counts + (weight < 0), 1)[before]
        self.p[places] = np.where(found > 0, self.model.kept(found, n) / room, np.abs(weight)[before] * self.p[places])

    def reach(self) -> np.ndarray:
        """How many words of its text, the start included, stand before each word."""
        sizes = np.array([d["size"] for d in self.row["documents"]])
        return np.arange(len(self.p)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    def scores(self) -> Iterator[dict]:
        model, counts = self.model, self.counts[0][self.runs[0].of]
        starts = np.flatnonzero(self.reach() == 0)
        columns = counts > 0, np.log10((counts + 1) / (model.total + model.vocabulary + 1)), np.log10(self.p)
        known, base, score = (np.add.reduceat(np.where(self.reach() == 0, 0, c), starts).tolist() for c in columns)
        for document, *sums in zip(self.row["documents"], known, base, score):
            yield {
                "doc_id": document["doc_id"], "trained": document["trained"], "n_tokens": document["size"] - 1,
                "n_known": sums[0], "train_tokens": model.total, "base_score": sums[1], "score": sums[2],
            }  # fmt: off


def score(documents: DataFrame, training: Column, order: int = 2) -> DataFrame:
    """``(doc_id, trained, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``base_score`` adds one to every word count; ``score`` is that of the
    backoff model over runs of up to ``order`` words.  Both are log10
    probabilities of the words, A-Z lower-cased, and the end of the text, so
    null and empty texts have one token.  Words never trained on share the
    probability of one unseen word.  Repeated rows count and are scored as
    often as they occur.  A text longer than a block is a block of its own.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("trained"))
    gathered = saved(made_from(texts, blocks, BLOCK.format(id_type), at_once=1))
    parts = min(max((gathered.agg(F.sum("words")).first()[0] or 0) // PARTITION_WORDS, 1), MOST_PARTITIONS)

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in rows_of(batches):
            for n, runs in enumerate(runs_of(row, order)):
                for part, own in by_part(runs.hashes, parts):
                    sent = {"hashes": pack(runs.hashes[own].view(np.int64)), "counts": squeezed(runs.trained[own])}
                    yield {"part": part, "n": n, "block": row["block"]} | sent

    def by_partition(sent: DataFrame) -> DataFrame:
        return sent.repartition("part", "n").sortWithinPartitions("part", "n", "block")

    sent = by_partition(made_from(gathered, send_counts, COUNTS, at_once=16))
    counted = saved(made_from(sent, lambda batches: totals(rows_of(batches)), COUNTED, at_once=16))
    seen = counted.where("seen IS NOT NULL").select("n", F.posexplode("seen")).groupBy("n", "pos").agg(F.sum("col").alias("sum"))
    lengths = defaultdict(list)
    for row in seen.orderBy("n", "pos").collect():
        lengths[row.n].append(row["sum"])
    model = Model(lengths, order)

    answers = counted.where("seen IS NULL").drop("seen")
    for n in range(1, order):

        def send_contexts(batches: Iterator[pa.RecordBatch], n: int = n) -> Iterator[dict]:
            for _, rows in groupby(rows_of(batches), itemgetter("block")):
                block = Block(rows, order, model)
                for shorter in range(1, n):
                    block.lengthen(shorter)
                *sums, shared = block.contexts(n)
                hashes, sums = block.runs[n - 1].hashes[shared], [values[shared] for values in sums]
                for part, own in by_part(hashes, parts):
                    packed = zip(("counts", "kept", "lower"), (squeezed(values[own]) for values in sums))
                    yield {"part": part, "n": n, "block": block.row["block"], "hashes": pack(hashes[own].view(np.int64))} | dict(packed)

        sent = by_partition(made_from(with_answers(gathered, answers), send_contexts, CONTEXTS, at_once=16))
        found = saved(made_from(sent, lambda batches: weights(rows_of(batches)), WEIGHTS, at_once=16))
        answers = answers.unionByName(found, allowMissingColumns=True)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, rows in groupby(rows_of(batches), itemgetter("block")):
            block = Block(rows, order, model)
            for n in range(1, order):
                block.lengthen(n)
            yield from block.scores()

    return made_from(with_answers(gathered, answers), finish, SCORED.format(id_type), at_once=1 << 12)


def with_answers(gathered: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block followed by what the partitions sent back to it, in their order."""
    both = gathered.drop("words").unionByName(answers, allowMissingColumns=True)
    return both.repartition("block").sortWithinPartitions("block", "n", "part")
