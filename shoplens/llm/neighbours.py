"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order.  Close vectors see the
pivots in a similar order, so candidates are taken from the inverted files of
the query's own pivots, ranked by footrule distance (how far the pivots have
moved between the two orders), and only the best are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 128  # vectors that serve as pivots
SAMPLED = 2048  # vectors, chosen by a hash, that pivots are taken from
PREFIX = 64  # nearest pivots that represent a vector
PROBES = 24  # inverted files read for a query
RERANKED = 0.1  # share of a block's vectors that is compared exactly
NEAR_TIE = 64  # footrule distance by which a candidate may miss that share and still be compared
BLOCK = 4096  # vectors in a block, on average
QUERY_BLOCK = 4096  # queries that meet a block together, on average


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, only finite numbers, not all zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def spread(units: np.ndarray) -> np.ndarray:
    """``PIVOTS`` of the vectors, or all, each the farthest from those taken before.

    A large group of near copies would otherwise supply many pivots, which say
    nothing about the order of all other vectors.
    """
    taken: list[int] = []
    closest = np.full(len(units), -2.0)
    for _ in range(min(PIVOTS, len(units))):
        taken.append(int(closest.argmin()))
        closest = np.maximum(closest, units @ units[taken[-1]])
        closest[taken] = np.inf
    return units[taken]


def places(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Place of every pivot in each vector's order; ``PREFIX`` for those beyond its prefix."""
    order = np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :PREFIX]
    result = np.full((len(units), len(pivots)), PREFIX, np.int16)
    np.put_along_axis(result, order, np.arange(order.shape[1], dtype=np.int16)[None], 1)
    return result


def search(queries: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the candidates to return from one block and their cosines."""
    index = places(vectors, pivots)
    files = [np.flatnonzero(index[:, p] < PROBES) for p in range(len(pivots))]
    wanted = max(4 * n, int(RERANKED * len(vectors)))
    for query, own in zip(queries, places(queries, pivots)):
        found = np.unique(np.concatenate([files[p] for p in np.flatnonzero(own < PROBES)]))
        if len(found) > wanted:
            footrule = np.abs(index[found] - own).sum(1)
            found = found[footrule <= np.partition(footrule, wanted)[wanted] + NEAR_TIE]  # near copies stay together
        elif len(found) <= n:  # the query itself may be among them
            found = np.arange(len(vectors))
        yield found, (vectors[found] * query).sum(1)  # equal vectors get equal scores


def nearest(vectors: DataFrame, queries: Column, n: int) -> DataFrame:
    """The ``n`` nearest other vectors of each query by cosine: ``(query_id, rank, vec_id, score)``.

    ``vectors`` has an id and an array column; ``queries`` says which rows are
    queries.  Ties go to the smaller id.  Vectors without a direction take no
    part.  Every block of vectors meets every block of queries.
    """
    key, vector = vectors.columns
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).withColumn(vector, F.col(vector).cast("array<double>"))
    sample = rows.orderBy(F.xxhash64(key, vector)).limit(SAMPLED).collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = spread(unit(np.array([r[vector] for r in sample])))
    asked = rows.where(queries)
    n_blocks = -(-rows.count() // BLOCK)
    n_query_blocks = -(-asked.count() // QUERY_BLOCK)

    blocks = rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(n_blocks)))
    every_query_block = F.explode(F.sequence(F.lit(0), F.lit(max(n_query_blocks - 1, 0))))
    blocks = blocks.withColumn("part", every_query_block)
    asked = asked.withColumn("part", F.pmod(F.xxhash64(key), F.lit(max(n_query_blocks, 1))).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(left) and len(right):
            ids, units = right[key].to_numpy(), unit(np.stack(right[vector]))
            for query, (found, scores) in zip(left[key], search(unit(np.stack(left[vector])), units, pivots, n)):
                other = ids[found] != query
                found, scores = ids[found][other], scores[other]
                best = np.lexsort((found, -scores))[:n]
                parts.append(pd.DataFrame({"query_id": query, "vec_id": found[best], "score": scores[best]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    pairs = asked.groupBy("part", "block").cogroup(blocks.groupBy("part", "block"))
    found = pairs.applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("query_id", "rank", "vec_id", "score")
