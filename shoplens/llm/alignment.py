"""Comparing how two tokenizers cut the same texts.

Tokens of the two sides that share a byte are linked.  How often each pair of
token ids is linked in the whole corpus is counted outside memory: every block
of texts writes its (pair, document) records in radix partitions of the second
side's ids, each partition as one compressed run sorted by pair.  A partition
merges its runs with a heap.  That needs only one entry per pair and block,
however common the pair.  All pairs of one second-side id come out in a row, so
its most frequent partner is known at once, and the counts stream back to the
blocks in the order in which they came.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import bytelevel
from shoplens.llm.columns import made_from, pack, rows_of, unpack
from shoplens.sources.sinks import saved

BLOCK_CHARS = 1 << 22  # text handled at once and gathered in one run per partition
PARTITION_BYTES = 1 << 23  # how much text there is for each partition
ID_BITS, DOCUMENT_BITS = 20, 23  # a pair of ids and a document's place in its block fit 63 bits
FRAME = 4096  # entries of a run that a merge unpacks at a time

DOCUMENT = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN = f"block long, part int, documents array<struct<{DOCUMENT}>>, summary array<binary>, records array<binary>"
COUNTED = "block long, part int, counts binary"
RESULT = f"{DOCUMENT}, n_best long, count_sum long"


class Side:
    """One tokenizer: its encoder, each id's bytes, and each id as text with either of two marks behind it."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: dict[int, bytes], marks: str) -> None:
        self.encode = encode
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(t) for t in self.tokens])
        self.written = np.array([[f"{i}{mark}".encode() for i in range(len(self.tokens))] for mark in marks])


def byte_side(vocabulary: str) -> Side:
    """A byte-level vocabulary (the text of its file); texts get a space in front."""
    encode = bytelevel.encoder(vocabulary, special=False)
    return Side(lambda text: encode(" " + text), bytelevel.token_bytes(vocabulary), ",|")


def piece_side(model: bytes) -> Side:
    """A sentence-piece model, which puts the space in front itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = pieces.id_to_piece(list(range(len(pieces))))
    tokens = {i: bytes([int(t[3:-1], 16)]) if pieces.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(names)}
    return Side(pieces.encode, tokens, ",;")


def ids_of(text: str | None, sides: tuple[Side, Side]) -> list[list[int]]:
    """A text's ids on both sides; none where a side does not give the text back."""
    if text:
        found = [side.encode(text) for side in sides]
        whole = b" " + text.encode()
        if all(b"".join([side.tokens[i] for i in ids]) == whole for side, ids in zip(sides, found)):
            return found
    return [[], []]


def group_digests(
    ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray], sides: tuple[Side, Side], sizes: np.ndarray
) -> list[str]:
    """SHA-256 of each document's groups, written like ``1,2|3;4|5,6``; nothing for a document of no tokens."""
    written = np.zeros(sum(map(len, ids)), f"S{max(side.written.itemsize for side in sides)}")
    before = np.searchsorted(groups[1], groups[0]), np.searchsorted(groups[0], groups[1], "right")  # tokens of the other side
    for side, i, group, others in zip(sides, ids, groups, before):
        last = np.diff(group, append=-1) != 0
        written[np.arange(len(i)) + others] = side.written[last.astype(int), i]
    characters = np.concatenate([[0], np.cumsum(np.char.str_len(written))])
    ends = characters[np.concatenate([[0], np.cumsum(sizes)])].tolist()
    text = written.tobytes().replace(b"\0", b"")
    return [sha256(text[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]


def aligned(keys: list[int], texts: list[str | None], sides: tuple[Side, Side], block: int, parts: int) -> Iterator[dict]:
    """A block of texts: first the documents' own figures, then one run of records for each partition."""
    found = [ids_of(text, sides) for text in texts]
    n_a, n_b = (np.array([len(ids[s]) for ids in found]) for s in (0, 1))
    a, b = (np.concatenate([np.array(ids[s], np.int64) for ids in found]) for s in (0, 1))
    end_a, end_b = np.cumsum(sides[0].lengths[a]), np.cumsum(sides[1].lengths[b])
    is_end = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 0), bool)  # for each byte, whether a token of A or B ends there
    is_end[0, end_a] = is_end[1, end_b] = True
    border = is_end.all(0)
    before_a, before_b, before_border = (np.cumsum(mark) - mark for mark in (*is_end, border))
    ends = np.flatnonzero(is_end.any(0))  # each stretch between two of these is what one pair of tokens shares
    at_a, at_b = before_a[ends], before_b[ends]
    document_of = np.repeat(np.arange(len(texts)), n_a)
    document = document_of[at_a]
    n_links = np.bincount(document, minlength=len(texts))
    n_groups = np.bincount(document_of[before_a[border]], minlength=len(texts))
    groups = before_border[end_a], before_border[end_b]
    figures = zip(keys, n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(), group_digests((a, b), groups, sides, n_a + n_b))
    names = [column.split()[0] for column in DOCUMENT.split(",")]
    yield {"block": block, "part": -1, "documents": [dict(zip(names, f)) for f in figures]}

    width = -(-len(sides[1].tokens) // parts)  # ids of one partition get neighbouring numbers
    number = b[at_b] % parts * width + b[at_b] // parts
    records, links = np.unique(((number << ID_BITS) + a[at_a] << DOCUMENT_BITS) + document, return_counts=True)
    pairs, document = records >> DOCUMENT_BITS, records & (1 << DOCUMENT_BITS) - 1
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    documents, total = np.diff(first, append=len(pairs)), np.add.reduceat(links, first) if len(first) else links
    cuts = np.searchsorted(pairs[first], np.arange(parts + 1) * width << ID_BITS)
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        pair = slice(cuts[part], cuts[part + 1])
        record = slice(first[pair.start], first[pair.stop] if pair.stop < len(first) else None)
        summary = [pack(pairs[first][pair]), pack(total[pair])]
        yield {"block": block, "part": part, "summary": summary, "records": [pack(documents[pair]), pack(document[record]), pack(links[record])]}


def entries(run: int, summary: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(pair, run, links) for each pair of a run, in order."""
    pairs, links = map(unpack, summary)
    for i in range(0, len(pairs), FRAME):
        yield from zip(pairs[i : i + FRAME].tolist(), repeat(run), links[i : i + FRAME].tolist())


def merged(runs: list[dict]) -> Iterator[dict]:
    """For each run of a partition, the corpus-wide links of its pairs, in its order.

    A count is doubled, and one more if no pair of the same second-side id has a higher one.
    """
    counts = [array("q") for _ in runs]
    merge = heapq.merge(*(entries(i, run["summary"]) for i, run in enumerate(runs)))
    for _, of_id in groupby(merge, lambda entry: entry[0] >> ID_BITS):
        partners = []
        for _, same in groupby(of_id, itemgetter(0)):
            _, holders, links = zip(*same)
            partners.append((sum(links), holders))
        best = max(partners)[0]
        for total, holders in partners:
            for run in holders:
                counts[run].append(2 * total + (total == best))
    for run, found in zip(runs, counts):
        yield {"block": run["block"], "part": run["part"], "counts": pack(np.array(found))}


def summed(rows: Iterator[dict]) -> Iterator[dict]:
    """The documents of each block with what all their links count.  For each partition the counts come before the run."""
    for _, of_block in groupby(rows, itemgetter("block")):
        documents = next(of_block)["documents"]
        n_best, count_sum = np.zeros((2, len(documents)), np.int64)
        for row in of_block:
            if row["counts"]:
                counts = unpack(row["counts"])
                continue
            n_documents, document, links = map(unpack, row["records"])
            count = np.repeat(counts, n_documents)
            np.add.at(n_best, document, links * (count & 1))
            np.add.at(count_sum, document, links * (count >> 1))
        for own, best, total in zip(documents, n_best.tolist(), count_sum.tolist()):
            yield own | {"n_best": best, "count_sum": total}


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str | None]]]:
    """Ids and texts, gathered up to ``BLOCK_CHARS``; a longer text is a block of its own."""
    keys, texts, chars = [], [], 0
    for key, text in (row.values() for row in rows_of(batches)):
        if chars + len(text or "") > BLOCK_CHARS and keys:
            yield keys, texts
            keys, texts, chars = [], [], 0
        keys.append(key)
        texts.append(text)
        chars += len(text or "")
    if keys:
        yield keys, texts


def compare_tokenizers(documents: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """How a byte-level vocabulary (A) and a sentence-piece model (B) cut each text of ``documents (id, text)``.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between
    places where tokens of both end, ``n_links`` the pairs of tokens that share a
    byte.  ``count_sum`` adds up how often each link's pair of ids is linked in
    the whole corpus, ``n_best`` counts the links whose id of B is linked with no
    other id of A more often.  ``groups_sha256`` is a digest of the groups.

    Null and empty texts, and texts that a side does not give back byte by
    byte, have no tokens: zeros and an empty digest.  Every row counts, so
    repeated rows give repeated results.
    """
    documents = documents.toDF("id", "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(max(size // PARTITION_BYTES, 1), 1 << 12)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sides = byte_side(vocabulary), piece_side(model)
        task = TaskContext.get().partitionId() << 32
        for i, (keys, texts) in enumerate(blocks(batches)):
            yield from aligned(keys, texts, sides, task + i, parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, runs in groupby(rows_of(batches), itemgetter("part")):
            yield from merged(list(runs))

    runs = saved(made_from(documents, align, RUN, at_once=64))
    by_part = runs.where("part >= 0").select("block", "part", "summary").repartition("part").sortWithinPartitions("part")
    both = runs.drop("summary").unionByName(made_from(by_part, count, COUNTED, at_once=64), allowMissingColumns=True)
    by_block = both.repartition("block").sortWithinPartitions("block", "part", F.col("counts").isNull())
    return made_from(by_block, lambda batches: summed(rows_of(batches)), RESULT, at_once=1 << 12)
