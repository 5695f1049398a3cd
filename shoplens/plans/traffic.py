"""Clickstream traffic: page views, visitors, trending items.

Every function takes the typed clickstream (``user_id, item_id, category_id,
behavior, ts``) or its page views, and returns a DataFrame.  Windows are
epoch-aligned and half-open; days are UTC dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bitmap import DEFAULT_BITS, bitmap_offset
from ..functions.time import floor_div, micros, to_micros, utc_day, utc_text
from ..operators.sketches import frequent_items
from ..operators.topk import top_counts, top_n
from ..operators.windows import bounds_of_window, leading_counts, sliding_counts, tumbling_agg

PAGE_VIEW = "pv"
HOUR = 3600

# Leaderboard text: a rule of 36 '=', the window end, one line per item.
REPORT_RULE = "=" * 36
REPORT_TIME_LABEL = "时间: "
REPORT_ITEM_LABEL = "商品ID="
REPORT_VIEWS_LABEL = "浏览量="


def keep_behavior(clicks: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Rows whose behavior equals ``behavior`` exactly (case and spaces matter)."""
    return clicks.where(F.col("behavior") == F.lit(behavior))


def page_view_rows(clicks: DataFrame) -> DataFrame:
    return keep_behavior(clicks, PAGE_VIEW)


def item_view_counts(views: DataFrame, size_s: float = HOUR, slide_s: float = 300) -> DataFrame:
    """Views per item for every sliding window: window_start, window_end, item_id, views."""
    counts = sliding_counts(views, ["item_id"], size_s, slide_s, count_col="views")
    return counts.select("window_start", "window_end", "item_id", "views")


def hot_items_ranked(
    views: DataFrame, n: int = 3, size_s: float = HOUR, slide_s: float = 300
) -> DataFrame:
    """Top ``n`` items per sliding window by views (ties: lower item_id first)."""
    counts = leading_counts(views, [], "item_id", n, size_s, slide_s, count_col="views")
    ranked = top_counts(counts, ["window_end"], "views", "item_id", n)
    return ranked.select("window_start", "window_end", "rank", "item_id", "views")


def hot_items_report(ranked: DataFrame) -> DataFrame:
    """One leaderboard text per window from ranked rows: window_end, report."""
    # At most n rows per window reach this aggregate.
    per_window = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_id", "views"))).alias("items")
    )
    item_line = f"No%d:  {REPORT_ITEM_LABEL}%d  {REPORT_VIEWS_LABEL}%d\n"
    body = F.array_join(
        F.transform("items", lambda e: F.format_string(item_line, e["rank"], e["item_id"], e["views"])), ""
    )
    report = F.concat(
        F.lit(REPORT_RULE + "\n" + REPORT_TIME_LABEL),
        utc_text("window_end", "yyyy-MM-dd HH:mm:ss.S"),
        F.lit("\n"),
        body,
        F.lit(REPORT_RULE + "\n\n"),
    )
    return per_window.select("window_end", report.alias("report"))


def hot_items(views: DataFrame, n: int = 3, size_s: float = HOUR, slide_s: float = 300) -> DataFrame:
    """Leaderboard text of the top ``n`` items for every sliding window."""
    return hot_items_report(hot_items_ranked(views, n, size_s, slide_s))


def page_views(views: DataFrame, size_s: float = HOUR) -> DataFrame:
    """Views per tumbling window: window_start, window_end, views."""
    return tumbling_agg(views, [], {"views": F.count(F.lit(1))}, size_s)


def unique_visitors(views: DataFrame, size_s: float = HOUR) -> DataFrame:
    """Distinct viewing users per tumbling window: window_start, window_end, visitors."""
    return tumbling_agg(views, [], {"visitors": F.count_distinct("user_id")}, size_s)


def approx_unique_visitors(views: DataFrame, size_s: float = HOUR, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct viewers per window; fixed memory per window."""
    return tumbling_agg(views, [], {"visitors_estimate": F.approx_count_distinct("user_id", rsd)}, size_s)


def with_bitmap_offset(views: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    return views.withColumn("offset", bitmap_offset("user_id", bits))


def bitmap_visitors(views: DataFrame, size_s: float = HOUR, bits: int = DEFAULT_BITS) -> DataFrame:
    """Distinct bitmap offsets of viewing users per tumbling window.

    Offsets are set in Spark bitmaps: one bitmap per window and bucket of
    offsets (``bitmap_construct_agg``, merged by OR across tasks), then the
    set bits are counted and summed per window.  A bucket's bitmap has a
    fixed size, so memory per window is bounded by the offset range.
    """
    pos = F.col("offset") + 1  # bitmap positions start at 1
    buckets = (
        with_bitmap_offset(views, bits)
        .withColumn("_w", F.window("ts", f"{to_micros(size_s)} microseconds"))
        .groupBy("_w", F.bitmap_bucket_number(pos).alias("_bucket"))
        .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(pos))).alias("_set"))
    )
    return buckets.groupBy("_w").agg(F.sum("_set").alias("visitors")).select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        F.col("visitors").cast("long"),
    )


def bitmap_running_visitors(
    views: DataFrame, size_s: float = HOUR, bits: int = DEFAULT_BITS, sub_window_s: float = 60
) -> DataFrame:
    """For every view, the window's count of distinct bitmap offsets so far,
    in (ts, user_id) order, counting this view.

    The count at a view is the number of offsets whose first occurrence in the
    window comes at or before it.  First occurrences are found by a grouped
    minimum and sorted in among the views, which are counted within
    sub-windows of ``sub_window_s``, so no task orders a whole window; what
    earlier sub-windows add is one small row for each.
    """
    size, sub = to_micros(size_s), to_micros(sub_window_s)
    v = with_bitmap_offset(views, bits).select(
        "user_id", "item_id", "ts", "offset",
        floor_div(micros("ts"), size).alias("_win"),
        floor_div(micros("ts"), sub).alias("_sub"),
    )
    firsts = v.groupBy("_win", "offset").agg(F.min(F.struct("ts", "user_id", "_sub")).alias("_f")).select("_win", "_f.*")
    rows = v.drop("offset").withColumn("_new", F.lit(0)).unionByName(firsts.withColumn("_new", F.lit(1)), allowMissingColumns=True)
    local = rows.withColumn("_run", F.sum("_new").over(Window.partitionBy("_win", "_sub").orderBy("ts", "user_id"))).where("_new = 0")

    # a sub-window's running total holds for the next ones, up to and including the next that adds to it
    by_sub = Window.partitionBy("_win").orderBy("_sub")
    last = floor_div((F.col("_win") + 1) * size - 1, sub)
    totals = firsts.groupBy("_win", "_sub").count().select(
        "_win", "_sub", F.sum("count").over(by_sub).alias("_prior"), F.coalesce(F.lead("_sub").over(by_sub), last).alias("_until")
    )
    totals = totals.where("_until > _sub").select("_win", F.explode(F.sequence(F.col("_sub") + 1, "_until")).alias("_sub"), "_prior")
    return local.join(totals, ["_win", "_sub"], "left").select(
        F.timestamp_micros(F.col("_win") * F.lit(size)).alias("window_start"),
        F.timestamp_micros((F.col("_win") + 1) * F.lit(size)).alias("window_end"),
        "ts",
        "user_id",
        "item_id",
        (F.col("_run") + F.coalesce("_prior", F.lit(0))).cast("long").alias("visitors"),
    )


def visitor_count_gap(views: DataFrame, size_s: float = HOUR, bits: int = DEFAULT_BITS) -> DataFrame:
    """Exact visitors against bitmap visitors per window, and their difference.

    Users who share an offset are counted first, so the log is read once.
    """
    size = to_micros(size_s)
    users = views.where("ts IS NOT NULL").select(floor_div(micros("ts"), size).alias("_w"), "user_id").distinct()
    offsets = with_bitmap_offset(users, bits).groupBy("_w", "offset").agg(F.count("user_id").alias("_users"))
    counts = offsets.groupBy("_w").agg(F.sum("_users").alias("exact_visitors"), F.count("offset").alias("bitmap_visitors"))
    return counts.select(
        *bounds_of_window("_w", size),
        "exact_visitors",
        "bitmap_visitors",
        (F.col("exact_visitors") - F.col("bitmap_visitors")).alias("hidden"),
    )


def unique_visitors_daily(views: DataFrame) -> DataFrame:
    """Distinct viewers and views per UTC day: day, visitors, views."""
    return views.groupBy(utc_day("ts").alias("day")).agg(
        F.count_distinct("user_id").alias("visitors"), F.count(F.lit(1)).alias("views")
    )


def unique_visitors_by_category(views: DataFrame, size_s: float = HOUR) -> DataFrame:
    """Distinct viewers per tumbling window and category (NULL is a group)."""
    return tumbling_agg(views, ["category_id"], {"visitors": F.count_distinct("user_id")}, size_s)


def category_view_counts(views: DataFrame, size_s: float = HOUR, slide_s: float = 300) -> DataFrame:
    """Views per category for every sliding window (NULL category is a group)."""
    counts = sliding_counts(views, ["category_id"], size_s, slide_s, count_col="views")
    return counts.select("window_start", "window_end", "category_id", "views")


def hot_items_by_category(
    views: DataFrame, n: int = 3, size_s: float = HOUR, slide_s: float = 300
) -> DataFrame:
    """Top ``n`` items per category and sliding window; uncategorised views left out."""
    counts = sliding_counts(
        views.where(F.col("category_id").isNotNull()),
        ["category_id", "item_id"],
        size_s,
        slide_s,
        count_col="views",
    )
    ranked = top_n(counts, ["window_end", "category_id"], [F.desc("views"), F.asc("item_id")], n)
    return ranked.select("window_start", "window_end", "category_id", "rank", "item_id", "views")


def hot_items_daily(views: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` items per UTC day by views: day, rank, item_id, views."""
    counts = views.groupBy(utc_day("ts").alias("day"), "item_id").agg(F.count(F.lit(1)).alias("views"))
    ranked = top_n(counts, ["day"], [F.desc("views"), F.asc("item_id")], n)
    return ranked.select("day", "rank", "item_id", "views")


def approx_hot_items_daily(views: DataFrame, n: int = 10, capacity: int = 1000) -> DataFrame:
    """Top ``n`` items per UTC day from bounded-memory frequent-item summaries:
    day, rank, item_id, views_estimate.  Estimates undercount by at most
    1 / (capacity + 1) of the day's views."""
    days = views.select(F.unix_date(utc_day("ts")).alias("_day"), "item_id")
    estimates = frequent_items(days, "_day", "item_id", capacity)
    ranked = top_n(estimates, ["_day"], [F.desc("estimate"), F.asc("item_id")], n)
    return ranked.select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        "rank",
        "item_id",
        F.col("estimate").alias("views_estimate"),
    )


def behavior_counts_hourly(clicks: DataFrame, size_s: float = HOUR) -> DataFrame:
    """Rows per tumbling window and behavior text as is (NULL is a group)."""
    return tumbling_agg(clicks, ["behavior"], {"events": F.count(F.lit(1))}, size_s)


def top_viewers_hourly(views: DataFrame, n: int = 10, size_s: float = HOUR) -> DataFrame:
    """The ``n`` users with most views per window, with their distinct items."""
    per_user = tumbling_agg(
        views,
        ["user_id"],
        {"views": F.count(F.lit(1)), "items": F.count_distinct("item_id")},
        size_s,
    )
    ranked = top_n(per_user, ["window_start"], [F.desc("views"), F.asc("user_id")], n)
    return ranked.select("window_start", "window_end", "rank", "user_id", "views", "items")


def repeat_visitors_daily(views: DataFrame, days: int = 7) -> DataFrame:
    """Per UTC day with views: users who viewed in the ``days`` days up to it,
    and those of them who did so on two or more days."""
    seen = views.select("user_id", utc_day().alias("seen")).distinct()
    by_user = Window.partitionBy("user_id").orderBy("seen")
    # a day of views counts until the user's next one takes over or the period ends
    until = F.least(F.date_add("seen", days - 1), F.date_sub(F.lead("seen").over(by_user), 1))
    repeats_until = F.date_add(F.lag("seen").over(by_user), days - 1)
    spans = seen.select("seen", repeats_until.alias("repeats_until"), F.date_diff(until, "seen").alias("_more"))
    each = spans.select("seen", "repeats_until", F.explode(F.sequence(F.lit(0), "_more")).alias("_after"))
    daily = each.groupBy(F.date_add("seen", F.col("_after")).alias("day")).agg(
        F.count("*").alias("visitors"),
        F.count_if(F.date_add("seen", F.col("_after")) <= F.col("repeats_until")).alias("repeat_visitors"),
        F.min("_after").alias("_since_views"),
    )
    return daily.where(F.col("_since_views") == 0).drop("_since_views")


def user_sessions(clicks: DataFrame, pause_s: float = 1800) -> DataFrame:
    """Visits of each user: runs of events with no pause above ``pause_s``.

    No visit can end and another start within a stretch of ``pause_s``, so events
    are first added up per stretch; only these sums are put in order per user.
    """
    pause = to_micros(pause_s)
    parts = clicks.groupBy("user_id", floor_div(micros("ts"), pause).alias("_stretch"), "item_id").agg(
        F.min("ts").alias("_from"),
        F.max("ts").alias("_to"),
        F.count("*").alias("_events"),
        F.count_if(F.col("behavior") == PAGE_VIEW).alias("_views"),
        F.count_if(F.col("behavior") == "buy").alias("_purchases"),
    )
    in_order = Window.partitionBy("user_id").orderBy("_stretch")
    stretches = parts.groupBy("user_id", "_stretch").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    gap = micros("_from") - micros(F.lag("_to").over(in_order))
    stretches = stretches.withColumn("_started", F.when(gap.isNull() | (gap > pause), F.col("_from")))
    visits = stretches.select(F.col("user_id").alias("_user"), F.col("_stretch").alias("_at"), F.max("_started").over(in_order).alias("session_start"))
    same = F.col("user_id").eqNullSafe(F.col("_user")) & F.col("_stretch").eqNullSafe(F.col("_at"))
    return parts.join(visits, same).groupBy("user_id", "session_start").agg(
        F.max("_to").alias("session_end"),
        F.sum("_events").alias("events"),
        F.sum("_views").alias("views"),
        F.sum("_purchases").alias("purchases"),
        F.count_distinct("item_id").alias("items"),
    )


def item_purchase_funnel(clicks: DataFrame) -> DataFrame:
    """Per item: users who viewed it, who then put it in the cart, and who then bought it."""
    keys = ["item_id", "user_id"]
    viewed = page_view_rows(clicks).groupBy(*keys).agg(F.min("ts").alias("since"))

    def next_step(behavior: str, reached: DataFrame) -> DataFrame:
        later = keep_behavior(clicks, behavior).join(reached, keys).where(F.col("ts") >= F.col("since"))
        return later.groupBy(*keys).agg(F.min("ts").alias("since"))

    carted = next_step("cart", viewed)
    steps = {"viewers": viewed, "carters": carted, "buyers": next_step("buy", carted)}
    counts = [users.groupBy("item_id").agg(F.count("*").alias(name)) for name, users in steps.items()]
    funnel = counts[0].join(counts[1], "item_id", "left").join(counts[2], "item_id", "left")
    return funnel.fillna(0, ["carters", "buyers"])
