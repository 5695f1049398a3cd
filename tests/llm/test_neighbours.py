"""Nearest neighbours against brute force."""

import os

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import neighbours


def test_recall_and_exact_scores(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    df = df.select("vec_id", "embedding")
    rows = dict(df.collect())
    ids = np.array(sorted(rows))
    units = neighbours.unit(np.array([rows[i] for i in ids], float))
    got = neighbours.nearest(df, F.col("vec_id") % 50 == 0, 5).collect()
    hits = 0
    for query in ids[ids % 50 == 0]:
        cosines = units @ units[ids == query][0]
        cosines[ids == query] = -2
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(cosines[ids == i][0] - s) < 1e-12 for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(ids[np.argsort(-cosines)[:5]]))
    assert hits >= 0.9 * len(got)


def test_recall_beside_a_large_group_of_near_copies(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    given = np.array([r.embedding for r in df.orderBy("vec_id").limit(2000).collect()], float)
    noise = np.random.default_rng(3).normal(0, 0.01 * given[0].std(), (1000, given.shape[1]))
    rows = np.concatenate([given, given[0] + noise])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 7, 5).collect()
    units = neighbours.unit(rows)
    hits = [0, 0]  # of other vectors, of the group
    for query in range(7, 3000, 20):
        cosines = units @ units[query]
        cosines[query] = -2
        hits[query >= 2000] += len({r.vec_id for r in got if r.query_id == query} & set(np.argsort(-cosines)[:5].tolist()))
    assert hits[0] >= 0.9 * 500 and hits[1] >= 0.9 * 250


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [5.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0])]
    df = spark.createDataFrame([*rows, (50, [0.0, 3.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 50 == 0, 2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, 2, 1.0), (0, 3, 1.0), (50, 0, 0.0), (50, 2, 0.0)]
    assert neighbours.nearest(df.limit(0), F.lit(True), 2).collect() == []


def test_query_among_few_candidates_leaves_room_for_others():
    side = np.repeat([1.0, -1.0], 30)
    vectors = neighbours.unit(np.array([side, side, -side, -side, -side]))
    ((found, _),) = neighbours.search(vectors[:1], vectors, np.eye(60), 2)
    assert len(found) == 5
