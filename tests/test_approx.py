"""Approximate jobs stay inside their stated error bounds."""

import math

from pyspark.sql import functions as F

from shoplens.jobs import ads, marketing, orders, traffic

from data_folders import data_dir


def within(est, exact, rel=0.10, floor=2):
    return abs(est - exact) <= max(rel * exact, floor)


def test_distinct_estimates(spark):
    d = data_dir("sf0.01")
    pairs = [
        (traffic.approx_unique_visitors(spark, d), traffic.unique_visitors(spark, d), ["window_start"], "visitors_estimate", "visitors"),
        (marketing.approx_channel_unique_users(spark, d), marketing.channel_unique_users(spark, d), ["window_start", "channel"], "users_estimate", "users"),
    ]
    for est, exact, keys, e, x in pairs:
        rows = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys]).select(est[e], exact[x]).collect()
        assert rows and all(within(r[e], r[x]) for r in rows)


def test_ad_clicker_estimates(spark):
    d = data_dir("sf0.01")
    clicks = ads.ad_click_log(spark, d)
    exact = clicks.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "province").agg(
        F.count_distinct("user_id").alias("users")
    )
    rows = ads.approx_unique_ad_clickers(spark, d).join(exact, ["window_start", "province"]).collect()
    assert rows and all(within(r.users_estimate, r.users) for r in rows)


def test_quantile_estimates_hold_their_rank_bounds(spark):
    d = data_dir("sf0.01")
    delays = orders.payment_delay(spark, d).withColumn("day", F.to_date("create_ts"))
    by_day = {}
    for r in delays.collect():
        by_day.setdefault(r.day, []).append(r.delay_s)
    for r in orders.approx_payment_delay_quantiles(spark, d).collect():
        values = sorted(by_day[r.day])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n
    for r in orders.payment_delay_quantiles(spark, d).collect():
        values = sorted(by_day[r.day])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v == values[math.ceil(round(q * len(values), 9)) - 1]


def test_frequent_items_bounds(spark):
    d = data_dir("sf0.1")
    exact = traffic.page_view_log(spark, d).groupBy(F.to_date("ts").alias("day"), "item_id").count()
    totals = {r.day: r.n for r in exact.groupBy("day").agg(F.sum("count").alias("n")).collect()}
    counts = {(r.day, r.item_id): r["count"] for r in exact.collect()}
    est = traffic.approx_hot_items_daily(spark, d).collect()
    for r in est:
        assert abs(r.views_estimate - counts[(r.day, r.item_id)]) <= 0.005 * totals[r.day]
    for day, n in totals.items():
        ranked = sorted((c for (dd, _), c in counts.items() if dd == day), reverse=True)
        reported = {r.item_id for r in est if r.day == day}
        assert len(reported) == min(10, len(ranked))
        tenth = ranked[min(9, len(ranked) - 1)]
        must = {i for (dd, i), c in counts.items() if dd == day and c > tenth + 0.01 * n}
        assert must <= reported
