"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Vectors are scaled to length one and rounded to 8-bit numbers.  A tile product
of two blocks of rounded vectors gives all their cosines at once, each wrong by
no more than a bound that follows from how far rounding moved the two vectors.
Most pairs are settled by it; the few near the threshold are computed in full
precision.  Pairs never leave their task: it returns how many links each vector
has, and no more links than it takes to connect what the pairs connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.components import components
from shoplens.sources.sinks import saved

LEVELS = 127
TILE = 2048  # vectors in a block; a tile product holds TILE * TILE numbers
PART_NUMBERS = 1 << 21  # components of all vectors of a part, which a task holds in memory
EXACT_COLUMNS = 1024  # products of so many 8-bit numbers add up exactly in single precision
ROUNDING = 1e-9  # far above the rounding errors of double precision


class Block:
    """Vectors scaled to length one, their 8-bit form and how far rounding moved each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps very large and very small numbers in range
        self.ids = ids
        self.units = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self.step = np.abs(self.units).max(1) / LEVELS
        self.levels = np.rint(self.units / self.step[:, None]).astype(np.int8)
        self.moved = np.linalg.norm(self.units - self.levels * self.step[:, None], axis=1)
        self.links = np.zeros(len(ids), np.int64)


def close_pairs(a: Block, b: Block, threshold: float) -> np.ndarray:
    """Which pairs of two blocks reach the threshold."""
    cosines = np.zeros((len(a.ids), len(b.ids)))
    for i in range(0, a.levels.shape[1], EXACT_COLUMNS):
        part = slice(i, i + EXACT_COLUMNS)
        cosines += a.levels[:, part].astype(np.float32) @ b.levels[:, part].astype(np.float32).T
    cosines *= a.step[:, None]
    cosines *= b.step
    # with x = x' + e and y = y' + f: |xy - x'y'| = |xf + ey'| <= |f| + |e| (1 + |f|)
    bound = b.moved + a.moved[:, None] * (1 + b.moved) + ROUNDING
    close = cosines >= threshold + bound
    rows, columns = np.nonzero((cosines >= threshold - bound) & ~close)
    for i in range(0, len(rows), TILE):
        r, c = rows[i : i + TILE], columns[i : i + TILE]
        close[r, c] = np.einsum("ij,ij->i", a.units[r], b.units[c]) >= threshold
    return close


def connecting_links(close: np.ndarray, a: Block, b: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links, as two arrays of ids, that connect the same vectors as all pairs in ``close``."""
    rows_left, columns_left = close.any(1), close.any(0)
    while rows_left.any():
        root = rows_left.argmax()
        rows_left[root] = False
        rows = np.array([root])
        while len(rows):
            columns = np.flatnonzero(close[rows].any(0) & columns_left)
            columns_left[columns] = False
            rows = np.flatnonzero(close[:, columns].any(1) & rows_left)
            rows_left[rows] = False
            reached = np.concatenate([b.ids[columns], a.ids[rows]])
            yield reached, np.full(len(reached), a.ids[root])


class Comparison:
    """All tile products of the two parts of one label that share a key."""

    def __init__(self, threshold: float) -> None:
        self.threshold = threshold
        self.first: list[Block] = []

    def add(self, block: Block, second: bool, alone: bool) -> Iterator[pa.RecordBatch]:
        """Compare a block with those of the other part, or with the part's own if it is ``alone``."""
        links = []
        if alone:
            close = close_pairs(block, block, self.threshold)
            np.fill_diagonal(close, False)
            block.links += close.sum(1)
            links += connecting_links(close, block, block)
        for other in self.first if second or alone else []:
            close = close_pairs(other, block, self.threshold)
            if close.any():
                other.links += close.sum(1)
                block.links += close.sum(0)
                links += connecting_links(close, other, block)
        if second:
            yield from linked_rows([block])
        else:
            self.first.append(block)
        for vectors, others in links:
            yield pa.RecordBatch.from_arrays([pa.array(vectors), pa.array(others), pa.nulls(len(vectors), pa.int64())], FOUND)

    def end(self) -> Iterator[pa.RecordBatch]:
        yield from linked_rows(self.first)


FOUND = ["vector", "other", "links"]


def linked_rows(blocks: list[Block]) -> Iterator[pa.RecordBatch]:
    """The numbers of links found for the vectors of ``blocks``."""
    for block in blocks:
        some = block.links > 0
        if some.any():
            ids = pa.array(block.ids[some])
            yield pa.RecordBatch.from_arrays([ids, ids, pa.array(block.links[some])], FOUND)


def compared(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """``FOUND`` rows for rows ``(vector, numbers, size, label, low, high, own)`` sorted by all after ``size``."""
    current, comparison = None, Comparison(threshold)
    for batch in batches:
        ids, size, low, high, own = (batch.column(i).to_numpy() for i in (0, 2, 4, 5, 6))
        numbers = batch.column(1)
        keys = np.stack([size, batch.column(3).to_numpy(), low, high, own])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(ids)]):
            key = tuple(keys[:4, start]) if end > start else current
            if key != current:
                yield from comparison.end()
                current, comparison = key, Comparison(threshold)
            for i in range(start, end, TILE):
                part = slice(i, min(i + TILE, end))
                values = numbers.slice(i, part.stop - i).flatten().to_numpy().reshape(part.stop - i, -1)
                block = Block(ids[part], values.astype(np.float64))
                yield from comparison.add(block, own[start] != low[start], low[start] == high[start])
    yield from comparison.end()


def near_duplicates(vectors: DataFrame, threshold: float) -> DataFrame:
    """``(id, n_links, component_id)`` for every row of ``vectors (id, numbers, label)``.

    ``n_links`` counts the other vectors of the same label and length whose
    cosine is at least ``threshold``, ``component_id`` is the smallest id that
    links lead to.  Vectors that are null, empty, zero or hold a null or
    non-finite number link with nothing, and neither do rows without a label
    or an id.  Each row with its own id counts as a vector of its own; rows
    that share an id get their links together.

    A label's vectors are dealt to parts that fit a task, and every two parts
    meet once, so a large label is spread over many tasks.
    """
    key, numbers, label = vectors.columns
    found = F.col("numbers")
    usable = vectors.toDF("vector", "numbers", "label").where(
        F.forall(found, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity here
        & F.exists(found, lambda x: x != 0) & F.col("vector").isNotNull() & F.col("label").isNotNull()
    )
    usable = usable.withColumn("size", F.size("numbers").cast("long"))
    large = usable.groupBy("label", "size").agg(F.ceil(F.count("*") * F.col("size") / PART_NUMBERS).alias("parts")).where("parts > 1")
    dealt = usable.join(large, ["label", "size"], "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("vector"), "parts"))
    met = dealt.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    order = ["size", "label", "low", "high", "own"]
    tiles = met.select(
        "vector", "numbers", "size", F.col("label").cast("long").alias("label"),
        F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own",
    ).repartition(*order[:-1]).sortWithinPartitions(*order)
    rows = saved(tiles.mapInArrow(lambda batches: compared(batches, threshold), "vector long, other long, links long"))

    counts = rows.groupBy("vector").agg(F.sum("links").alias("n_links"))
    roots = components(rows.select("vector", "other"))
    joined = vectors.select(F.col(key).alias("vector")).join(counts, "vector", "left").join(
        roots.withColumnRenamed("node", "vector"), "vector", "left"
    )
    return joined.select(
        F.col("vector").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("root", "vector").alias("component_id")
    )
