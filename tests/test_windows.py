"""The sliding-count plans agree with each other and with Spark's own windows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.operators.topk import top_counts, top_n
from shoplens.operators.windows import leading_counts, sliding_counts, tumbling_agg

T0 = 1_748_736_000


def rows(seed, n=400):
    rnd = random.Random(seed)
    # made-up events: a key that is sometimes NULL, times over half a day
    return [(rnd.choice(["a", "b", None]), T0 + rnd.randrange(0, 43_200)) for _ in range(n)]


def as_set(df, keys):
    return Counter(tuple(r) for r in df.select(*keys, "window_start", "window_end", "count").collect())


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("size,slide", [(3600, 300), (3600, 5), (600, 60)])
def test_panes_prefix_and_spark_windows_agree(spark, seed, size, slide):
    df = spark.createDataFrame(rows(seed), "k string, s long").select("k", F.timestamp_seconds("s").alias("ts"))
    panes = as_set(sliding_counts(df, ["k"], size, slide, method="panes"), ["k"])
    prefix = as_set(sliding_counts(df, ["k"], size, slide, method="prefix"), ["k"])
    w = df.groupBy("k", F.window("ts", f"{size} seconds", f"{slide} seconds").alias("w")).count()
    spark_windows = Counter(tuple(r) for r in w.select("k", "w.start", "w.end", "count").collect())
    assert panes == prefix == spark_windows


def test_global_prefix_sums_without_keys(spark):
    df = spark.createDataFrame(rows(3), "k string, s long").select(F.timestamp_seconds("s").alias("ts"))
    got = sliding_counts(df, [], 3600, 5, method="prefix")
    assert got.agg(F.sum("count")).first()[0] == 400 * 720


def test_overlapping_windows_are_not_shuffled(spark):
    df = spark.createDataFrame(rows(4), "k string, s long").select("k", F.timestamp_seconds("s").alias("ts"))
    plan = sliding_counts(df, ["k"], 3600, 300)._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("Generate explode(sequence(")]
    assert "Exchange" not in above and "Aggregate" not in above


def test_top_counts_are_the_exact_first_ones(spark):
    rnd = random.Random(5)
    # made-up counts with many ties, a group with few items and one without a name
    data = [(g, i, rnd.randrange(1, 6)) for g, n in (("a", 900), ("b", 2), (None, 300)) for i in range(n)]
    counts = spark.createDataFrame(data, "g string, item long, n long")
    got = Counter(tuple(r) for r in top_counts(counts, ["g"], "n", "item", 3).select("g", "rank", "item", "n").collect())
    want = Counter()
    for g in ("a", "b", None):
        best = sorted((-n, i) for h, i, n in data if h == g)[:3]
        want.update((g, rank, i, -n) for rank, (n, i) in enumerate(best, 1))
    assert got == want


def test_top_counts_order_few_rows(spark):
    counts = spark.range(20_000).select(F.lit("a").alias("g"), "id", (F.col("id") % 5000).alias("n")).coalesce(1)
    plan = top_counts(counts, ["g"], "n", "id", 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftOuter" in plan[: plan.index("Range")] and "_least" in plan


def test_tumbling_windows_are_grouped_by_number(spark):
    df = spark.createDataFrame([("a", -1), ("a", 0), ("a", 3600), ("b", None)], "k string, s long")
    counted = tumbling_agg(df.select("k", F.timestamp_seconds("s").alias("ts")), [], {"n": F.count("k")})
    got = {(r.a, r.b, r.n) for r in counted.select(F.unix_seconds("window_start").alias("a"), F.unix_seconds("window_end").alias("b"), "n").collect()}
    assert got == {(-3600, 0, 1), (0, 3600, 1), (3600, 7200, 1)}
    assert "struct" not in counted._jdf.queryExecution().optimizedPlan().toString()


def test_only_items_that_can_lead_are_counted_in_every_window(spark):
    # made-up views: three busy items, many rare ones, and one that leads for a few minutes only
    rows = [("g", i, 100 * s + i) for s in range(200) for i in (1, 2, 3) for _ in range(i)]
    rows += [("g", 10 + i, (i * 37) % 20_000) for i in range(400)] + [("g", 5, 9000 + s % 50) for s in range(90)]
    rows += [("h", i, i * 700) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, item long, s long").select("g", "item", F.timestamp_seconds("s").alias("ts"))
    for groups in ([], ["g"]):
        for size in (3600, 900, 1500):
            few = leading_counts(df, groups, "item", 3, size, 300)
            every = sliding_counts(df, [*groups, "item"], size, 300)
            order = [F.desc("count"), F.asc("item")]
            got, want = (Counter(map(tuple, top_n(c.select("window_end", *groups, "item", "count"), ["window_end", *groups], order, 3).collect())) for c in (few, every))
            assert got == want and few.count() < every.count() / 2
