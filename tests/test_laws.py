"""Relations that must hold between the jobs' results."""

from pyspark.sql import functions as F

from shoplens.jobs import ads, marketing, orders, traffic
from shoplens.plans import traffic as traffic_plan

from data_folders import data_dir

D = "sf0.01"


def test_bitmap_visitors_never_exceed_exact_visitors(spark):
    gap = traffic.visitor_count_gap(spark, data_dir(D))
    assert gap.where((F.col("hidden") < 0) | (F.col("bitmap_visitors") < 1)).count() == 0


def test_channel_counts_sum_to_totals(spark):
    d = data_dir(D)
    per_window = marketing.marketing_by_channel(spark, d).groupBy("window_end").agg(F.sum("events").alias("s"))
    totals = marketing.marketing_total(spark, d)
    joined = per_window.join(totals, "window_end", "full_outer")
    assert joined.where(~F.col("s").eqNullSafe(F.col("events"))).count() == 0


def test_running_visitors_end_at_the_hourly_bitmap_count(spark):
    d = data_dir(D)
    last = traffic.bitmap_running_visitors(spark, d).groupBy("window_start").agg(F.max("visitors").alias("last"))
    hourly = traffic.bitmap_visitors(spark, d)
    assert last.join(hourly, "window_start").where(F.col("last") != F.col("visitors")).count() == 0
    assert last.count() == hourly.count()


def test_over_cap_days_are_the_warned_days(spark):
    d = data_dir(D)
    flagged = {(r.user_id, r.day) for r in ads.daily_user_clicks(spark, d).where("over_cap").collect()}
    warned = {(r.user_id, r.day) for r in ads.click_cap_warnings(spark, d).collect()}
    assert flagged == warned and warned


def test_screening_never_adds_clicks(spark):
    d = data_dir(D)
    screened = ads.screened_ad_clicks(spark, d).withColumnRenamed("clicks", "kept")
    full = ads.ad_clicks_by_province(spark, d)
    j = screened.join(full, ["window_end", "province"], "left")
    assert j.where(F.col("clicks").isNull() | (F.col("kept") > F.col("clicks"))).count() == 0


def test_timeout_counts_add_up(spark):
    hourly = orders.order_timeouts_hourly(spark, data_dir(D))
    assert hourly.where(F.col("paid") + F.col("timed_out") != F.col("creates")).count() == 0


def test_results_ignore_partitioning(spark):
    views = traffic.page_view_log(spark, data_dir(D))
    a = traffic_plan.hot_items_ranked(views).collect()
    b = traffic_plan.hot_items_ranked(views.repartition(13, "user_id")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
