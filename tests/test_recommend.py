"""Recommendations: their form, their quality on the held-out day, and that they are exact and personal."""

import re

import pytest
from pyspark.sql import functions as F

from shoplens.functions.time import utc_day
from shoplens.jobs import traffic
from shoplens.plans import recommend

from data_folders import data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_lists_are_complete_personal_and_good(spark, scratch_dir, sf):
    lists = traffic.item_recommendations(spark, data_dir(sf), scratch_dir)
    views = traffic.page_view_log(spark, data_dir(sf))
    last = views.agg(F.max(utc_day())).first()[0]
    by_user = lists.groupBy("user_id").agg(
        F.sort_array(F.collect_list("rank")).alias("ranks"), F.sort_array(F.collect_set("item_id")).alias("items")
    ).collect()
    assert {r.user_id for r in by_user} == {r[0] for r in views.where(utc_day() < F.lit(last)).select("user_id").distinct().collect()}
    assert all(r.ranks == list(range(1, 11)) and len(r["items"]) == 10 for r in by_user)
    assert len({tuple(r["items"]) for r in by_user}) > len(by_user) / 2
    day, hits, popular = spark.read.parquet(f"{scratch_dir}/quality").first()
    assert day == last and hits >= 0.8 * popular > 0


def views_of(spark, rows):
    return spark.createDataFrame(rows, "user_id long, item_id long, category_id int, d int").select(
        "user_id", "item_id", "category_id", F.timestamp_seconds(F.col("d") * 86400).alias("ts")
    )


def test_lists_equal_scoring_every_item_for_every_user(spark):
    rows = [(u, (u * i * i) % 40, (u * i * i) % 40 % 6 or None, i % 3) for u in range(1, 30) for i in range(1, 9)]
    views = views_of(spark, rows)
    again, category, popular = recommend.learn_weights(views)
    n_item, n_user, n_own, n_liked, n_cat = {}, {}, {}, {}, {}
    for u, i, c, _ in rows:
        for counts, key in ((n_item, i), (n_user, u), (n_own, (u, i)), (n_liked, (u, c)), (n_cat, c)):
            counts[key] = counts.get(key, 0) + 1
    category_of = {i: c for _, i, c, _ in rows}

    def score(u, i):
        c = category_of[i]
        liked = n_liked.get((u, c), 0) / n_user[u] * n_item[i] / n_cat[c]
        return again * n_own.get((u, i), 0) / n_user[u] + category * liked + popular * n_item[i] / len(rows)

    got = {(r.user_id, r["rank"]): r.item_id for r in recommend.item_recommendations(views, 5).collect()}
    for u in n_user:
        best = sorted((score(u, i) for i in n_item), reverse=True)[:5]
        assert [score(u, got[u, k + 1]) for k in range(5)] == pytest.approx(best)


def test_few_items_and_a_single_day(spark):
    few = recommend.item_recommendations(views_of(spark, [(1, 7, 1, 0), (2, 8, None, 1)]))
    assert sorted(map(tuple, few.collect())) == [(1, 1, 7), (1, 2, 8), (2, 1, 8), (2, 2, 7)]
    assert recommend.item_recommendations(views_of(spark, [])).collect() == []


def test_hopeless_candidates_are_dropped_before_users_are_gathered(spark):
    rows = [(u, (u * i * i) % 40, (u * i * i) % 40 % 6, i % 3) for u in range(1, 30) for i in range(1, 9)]
    plan = recommend.item_recommendations(views_of(spark, rows), 5)._jdf.queryExecution().optimizedPlan().toString()
    gathered = plan[plan.index("RepartitionByExpression [user_id") :]
    assert re.search(r"Filter .*>= \d", gathered)
