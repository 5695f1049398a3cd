"""Near-duplicate embeddings against all cosines, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import neardup

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, threshold):
    usable = [(i, v, g) for i, v, g in rows if g is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = {i: set() for i, _, _ in rows}
    for i, v, g in usable:
        for j, w, h in usable:
            if i < j and g == h and len(v) == len(w):
                a, b = (np.array(x, np.float32).astype(np.float64) for x in (v, w))
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                    links[i].add(j)
                    links[j].add(i)
    result = {}
    for i in sorted(links):
        if i not in result:
            reached, waiting = {i}, [i]
            while waiting:
                new = links[waiting.pop()] - reached
                reached |= new
                waiting += new
            result |= {j: (len(links[j]), i) for j in reached}
    return result


def found(spark, rows, threshold=0.93):
    got = neardup.near_duplicates(spark.createDataFrame(rows, SCHEMA), threshold).collect()
    assert len(got) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in got}


def made_up(n, seed=1):
    """Groups of vectors that drift away from each other step by step, copies and strangers."""
    rng, rows, vector = np.random.default_rng(seed), [], None
    for i in range(n):
        kind = rng.integers(10)
        vector = rng.normal(size=16) if vector is None or kind < 3 else vector + (kind > 4) * rng.normal(size=16) * 0.25
        rows.append((i * 7, [float(x) for x in vector * 10.0 ** rng.integers(-3, 4)], int(rng.integers(3))))
    return rows


@pytest.mark.parametrize("tile, part", [(2048, 1 << 21), (16, 16 * 40)])
def test_links_and_components_equal_all_cosines(spark, monkeypatch, tile, part):
    monkeypatch.setattr(neardup, "TILE", tile)
    monkeypatch.setattr(neardup, "PART_NUMBERS", part)
    rows = made_up(500)
    want = brute_force(rows, 0.93)
    assert found(spark, rows) == want
    assert sum(n for n, _ in want.values()) > 500 and len({c for _, c in want.values()}) > 50


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0], [1.0], [1.0, 0.0, 0.0]]
    rows = [(i, v, 1) for i, v in enumerate(odd)] + [(20, [3.0, 4.0], None), (21, [3.0, 4.0], None), (22, [3.0, 4.0], 2)]
    rows += [(30, [3.0, 4.0], 1), (31, [3e-30, 4e-30], 1), (32, [3e30, 4e30], 1), (33, [-3.0, -4.0], 1)]
    assert found(spark, rows) == {i: (0, i) for i, _, _ in rows} | {30: (2, 30), 31: (2, 30), 32: (2, 30)}
    assert neardup.near_duplicates(spark.createDataFrame([], SCHEMA), 0.9).collect() == []


def test_rounding_never_exceeds_its_bound():
    vectors = np.random.default_rng(3).normal(size=(300, 24)) ** 3
    block = neardup.Block(np.arange(300), vectors)
    exact = block.units @ block.units.T
    for threshold in (0.0, 0.3, 0.93, exact[5, 9]):
        assert (neardup.close_pairs(block, block, threshold) == (exact >= threshold))[~np.eye(300, dtype=bool)].mean() > 0.99999


def test_a_large_group_of_copies(spark):
    rows = [(i, [1.0, 2.0, i % 2 * 1e-4], 5) for i in range(6000)] + [(9000, [1.0, -2.0, 0.0], 5)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("vec_id", F.col("vec_id") + 3)
    got = neardup.near_duplicates(df, 0.93).groupBy("n_links", "component_id").count().collect()
    assert sorted(map(tuple, got)) == [(0, 9003, 1), (5999, 3, 6000)]
