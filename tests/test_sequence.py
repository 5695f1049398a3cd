"""The bucketed neighbour operators equal plain per-key window functions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.sequence import carry_forward_max, with_previous, with_recent

T0 = 1_748_736_000


def events(spark, seed):
    rnd = random.Random(seed)
    # made-up events: one hot key spread over many hour buckets, a few quiet keys
    rows = [(1, rnd.choice("ab"), T0 + rnd.randrange(0, 12 * 3600)) for _ in range(600)]
    rows += [(k, rnd.choice("ab"), T0 + rnd.randrange(0, 48 * 3600)) for k in (2, 3, 4) for _ in range(5)]
    return spark.createDataFrame(rows, "k long, v string, s long").select("k", "v", F.timestamp_seconds("s").alias("ts"))


def test_with_previous_equals_lag(spark):
    df = events(spark, 11)
    order = [F.asc("ts"), F.asc("v")]
    got = with_previous(df, ["k"], order, ["v", "ts"], bucket_s=600)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("k", "v", "ts", F.lag("v").over(w).alias("prev_v"), F.lag("ts").over(w).alias("prev_ts"))
    cols = ["k", "v", "ts", "prev_v", "prev_ts"]
    # rows tied on the whole order are interchangeable, so compare as multisets
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_carry_forward_equals_running_max(spark):
    df = events(spark, 12).withColumn("x", F.when(F.col("v") == "a", F.unix_seconds("ts")))
    order = [F.asc("ts"), F.asc("v")]
    got = carry_forward_max(df, ["k"], order, "x", "carried", bucket_s=600)
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("carried", F.max("x").over(w))
    cols = ["k", "v", "ts", "carried"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_recent_rows_are_found_in_one_pass(spark):
    df = events(spark, 13)
    order = [F.asc("ts"), F.asc("v")]
    found = with_recent(df, ["k"], order, ["v", "ts"], 60, bucket_s=600)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("k", "v", "ts", F.lag("v").over(w).alias("prev_v"), F.lag("ts").over(w).alias("prev_ts"))

    def near(rows):
        return sorted(map(tuple, rows.where("prev_ts >= ts - INTERVAL 60 SECONDS").select(*want.columns).collect()), key=str)

    assert near(found) == near(want) and found.count() == df.count()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
