"""Items that each user is likely to view next, learned from page views.

A user's next view is taken to follow one of three habits: going back to an
item seen before, looking at what is popular in a category the user likes, or
at what is popular overall.  Each habit is a distribution over items; how much
each counts is learned from the latest day of views by expectation maximisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..operators.topk import top_n
from ..sources.sinks import saved

EQUAL_WEIGHTS = (1 / 3, 1 / 3, 1 / 3)
ROUNDS = 12
LEAST_WEIGHT = 0.05


def habits(views: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(views per user and item, views per user and category, views per item), each with its shares."""
    own = views.groupBy("user_id", "item_id").agg(F.count("*").alias("n"), F.min("category_id").alias("category_id"))
    items = own.groupBy("item_id").agg(
        F.sum("n").alias("n"), F.coalesce(F.min("category_id"), F.lit(-1)).alias("category_id")
    )
    by_category = items.groupBy("category_id").agg(F.sum("n").alias("in_category"))
    total = items.agg(F.sum("n")).first()[0] or 1
    items = items.join(by_category, "category_id").select(
        "item_id", "category_id", (F.col("n") / F.col("in_category")).alias("of_category"), (F.col("n") / total).alias("of_all")
    )
    items = saved(items)
    of_user = F.col("n") / F.sum("n").over(Window.partitionBy("user_id"))
    own = own.select("user_id", "item_id", "n").join(items, "item_id")
    own = saved(own.select("user_id", "item_id", of_user.alias("own"), "category_id", "of_category", "of_all"))
    liked = own.groupBy("user_id", "category_id").agg(F.sum("own").alias("liked"))
    return own, saved(liked), items


def learn_weights(views: DataFrame, rounds: int = ROUNDS) -> Sequence[float]:
    """How much each habit counts, from what users viewed on the latest day of ``views`` against the days before."""
    dated = views.withColumn("day", utc_day())
    latest = dated.agg(F.max("day")).first()[0]
    own, liked, items = habits(dated.where(F.col("day") < F.lit(latest)))
    pairs = dated.where(F.col("day") == F.lit(latest)).select("user_id", "item_id").distinct()
    known = pairs.join(items, "item_id").join(own.select("user_id").distinct(), "user_id", "left_semi")
    shares = (
        known.join(liked, ["user_id", "category_id"], "left")
        .join(own.select("user_id", "item_id", "own"), ["user_id", "item_id"], "left")
        .select(F.coalesce("own", F.lit(0.0)), F.coalesce(F.col("liked") * F.col("of_category"), F.lit(0.0)), "of_all")
        .toDF("a", "b", "c")
    )
    shares = saved(shares)
    weights = EQUAL_WEIGHTS
    for _ in range(rounds):
        parts = [w * F.col(name) for w, name in zip(weights, shares.columns)]
        sums = shares.agg(*(F.sum(part / sum(parts)) for part in parts)).first()
        if sums[0] is None:  # nobody was there on both days
            return EQUAL_WEIGHTS
        weights = [s / sum(sums) for s in sums]
    return [LEAST_WEIGHT + (1 - len(weights) * LEAST_WEIGHT) * w for w in weights]


def item_recommendations(views: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` likeliest items of every user with a view: user_id, rank, item_id.

    Within a category, items a user has not seen rank alike for everyone, so
    the best ``n`` are among the user's own items, the ``n`` most viewed of each
    category the user likes and the ``n`` most viewed of all: these candidates
    give the exact list.  Fewer than ``n`` items give shorter lists.
    """
    views = saved(views.select("user_id", "item_id", "category_id", "ts"))
    again, category, popular = learn_weights(views)
    own, liked, items = habits(views)

    def score(liked: Column) -> Column:
        return category * F.coalesce(liked, F.lit(0.0)) * F.col("of_category") + popular * F.col("of_all")

    seen = own.withColumn("liked", F.sum("own").over(Window.partitionBy("user_id", "category_id")))
    leaders = top_n(items, ["category_id"], [F.desc("of_all"), F.asc("item_id")], n).drop("rank")
    of_all = items.orderBy(F.desc("of_all"), F.asc("item_id")).limit(n).collect()
    everywhere = F.array(*(F.struct(F.lit(r.item_id).alias("item_id"), F.lit(popular * r.of_all).alias("score")) for r in of_all))
    candidates = seen.select("user_id", "item_id", (again * F.col("own") + score(F.col("liked"))).alias("score")).union(
        liked.join(leaders, "category_id").select("user_id", "item_id", score(F.col("liked")).alias("score"))
    )
    if len(of_all) == n:
        # everyone has n candidates at least as good as the last of these
        candidates = candidates.where(F.col("score") >= popular * of_all[-1].of_all)
    if of_all:
        candidates = candidates.union(own.select("user_id").distinct().select("user_id", F.inline(everywhere)))
    # a candidate met in several ways counts with its full score, which is the largest
    scored = candidates.repartition("user_id").groupBy("user_id", "item_id").agg(F.max("score").alias("score"))
    return top_n(scored, ["user_id"], [F.desc("score"), F.asc("item_id")], n).select("user_id", "rank", "item_id")


def hits(recommended: DataFrame, viewed: DataFrame) -> int:
    """How many different (user, item) pairs of ``viewed`` were recommended."""
    keys = ["user_id", "item_id"]
    return viewed.select(*keys).distinct().join(recommended.select(*keys), keys, "left_semi").count()
