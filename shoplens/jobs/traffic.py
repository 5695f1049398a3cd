"""Clickstream jobs: each reads ``user_behavior`` from a data folder.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over a table named
``user_behavior``; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..operators.topk import top_n
from ..plans import recommend
from ..plans import traffic as plan
from ..sources import sinks
from ..sources.logs import BEHAVIOR_LOG, from_folder, read_behavior_log as _read, schema_of


def behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_folder(_read, spark, data_dir, BEHAVIOR_LOG)


def page_view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.page_view_rows(behavior_log(spark, data_dir))


def read_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clickstream scan."""
    return behavior_log(spark, data_dir)


def keep_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view rows of the clickstream."""
    return page_view_log(spark, data_dir)


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per item, 1 hour windows sliding by 5 minutes."""
    return plan.item_view_counts(page_view_log(spark, data_dir))


def hot_items_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items per 1 hour window sliding by 5 minutes."""
    return plan.hot_items_ranked(page_view_log(spark, data_dir))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items per sliding hour as a text leaderboard."""
    return plan.hot_items(page_view_log(spark, data_dir))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per UTC hour."""
    return plan.page_views(page_view_log(spark, data_dir))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewing users per UTC hour."""
    return plan.unique_visitors(page_view_log(spark, data_dir))


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewing users per UTC hour."""
    return plan.approx_unique_visitors(page_view_log(spark, data_dir))


def bitmap_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bitmap offsets of viewing users per UTC hour."""
    return plan.bitmap_visitors(page_view_log(spark, data_dir))


def bitmap_running_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view, the hour's bitmap visitor count so far."""
    return plan.bitmap_running_visitors(page_view_log(spark, data_dir))


def visitor_count_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors hidden by bitmap collisions per UTC hour."""
    return plan.visitor_count_gap(page_view_log(spark, data_dir))


def unique_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers and views per UTC day."""
    return plan.unique_visitors_daily(page_view_log(spark, data_dir))


def unique_visitors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per UTC hour and category."""
    return plan.unique_visitors_by_category(page_view_log(spark, data_dir))


def category_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per category, 1 hour windows sliding by 5 minutes."""
    return plan.category_view_counts(page_view_log(spark, data_dir))


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items per category and sliding hour."""
    return plan.hot_items_by_category(page_view_log(spark, data_dir))


def hot_items_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 items per UTC day."""
    return plan.hot_items_daily(page_view_log(spark, data_dir))


def approx_hot_items_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated top 10 items per UTC day from bounded-memory summaries."""
    return plan.approx_hot_items_daily(page_view_log(spark, data_dir))


def behavior_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream rows per UTC hour and behavior text."""
    return plan.behavior_counts_hourly(behavior_log(spark, data_dir))


def top_viewers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 viewing users per UTC hour, with their distinct items."""
    return plan.top_viewers_hourly(page_view_log(spark, data_dir))


def repeat_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of the past week and those who came on two or more days, per UTC day."""
    return plan.repeat_visitors_daily(page_view_log(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user, separated by 30 minutes without activity."""
    return plan.user_sessions(behavior_log(spark, data_dir))


def item_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, carters and buyers per item."""
    return plan.item_purchase_funnel(behavior_log(spark, data_dir))


RECOMMENDATION_SCHEMA = schema_of("user_id bigint, rank int, item_id bigint")


def item_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten items for each user, learned from all days but the last.

    The lists are written as ``lists``; ``quality`` beside it says how many of
    the last day's views they foresaw, and how many the ten most viewed items
    would have.  The lists are returned."""
    path = out_dir or sinks.fresh_dir(spark, "item_recommendations")
    views = page_view_log(spark, data_dir)
    last = views.agg(F.max(utc_day())).first()[0]
    earlier, held_out = views.where(utc_day() < F.lit(last)), views.where(utc_day() == F.lit(last))
    sinks.write_results(recommend.item_recommendations(earlier), f"{path}/lists")
    lists = spark.read.schema(RECOMMENDATION_SCHEMA).parquet(f"{path}/lists")
    top = top_n(earlier.groupBy("item_id").count(), [], [F.desc("count"), F.asc("item_id")], 10)
    returning = held_out.join(lists.select("user_id").distinct(), "user_id", "left_semi")
    popular = returning.select("user_id", "item_id").distinct().join(F.broadcast(top), "item_id", "left_semi").count()
    measured = spark.createDataFrame([(last, recommend.hits(lists, held_out), popular)], "day date, hits long, hits_of_most_viewed long")
    sinks.write_results(measured, f"{path}/quality")
    return lists


# Reference SQL (DuckDB) --------------------------------------------------

_VIEWS = """views AS (
  SELECT user_id, item_id, category_id, behavior, epoch_s,
         make_timestamp(epoch_s * 1000000) AS ts
  FROM user_behavior WHERE behavior = 'pv')"""

_HOUR = """make_timestamp((epoch_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end"""

# Every view lies in 12 windows of 1 hour sliding by 5 minutes.
_SLIDING_VIEWS = """sliding AS (
  SELECT v.*, (epoch_s // 300 + 1 + j) * 300 AS end_s
  FROM views v, range(0, 12) t(j))"""

READ_BEHAVIOR_LOG_SQL = """
SELECT user_id, item_id, category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
FROM user_behavior"""

KEEP_PAGE_VIEWS_SQL = f"""
WITH {_VIEWS}
SELECT user_id, item_id, category_id, behavior, ts FROM views"""

ITEM_VIEW_COUNTS_SQL = f"""
WITH {_VIEWS}, {_SLIDING_VIEWS}
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start,
       make_timestamp(end_s * 1000000) AS window_end, item_id, count(*) AS views
FROM sliding GROUP BY end_s, item_id"""

HOT_ITEMS_RANKED_SQL = f"""
WITH counts AS ({ITEM_VIEW_COUNTS_SQL})
SELECT window_start, window_end, rank, item_id, views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 3"""

HOT_ITEMS_SQL = f"""
WITH ranked AS ({HOT_ITEMS_RANKED_SQL})
SELECT window_end,
       repeat('=', 36) || chr(10) || '时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rank || ':  商品ID=' || item_id || '  浏览量=' || views || chr(10), '' ORDER BY rank)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM ranked GROUP BY window_end"""

PAGE_VIEWS_SQL = f"""
WITH {_VIEWS}
SELECT {_HOUR}, count(*) AS views FROM views GROUP BY ALL"""

UNIQUE_VISITORS_SQL = f"""
WITH {_VIEWS}
SELECT {_HOUR}, count(DISTINCT user_id) AS visitors FROM views GROUP BY ALL"""

# Offset: fold h = h * 61 + character code over the decimal text, low 30 bits.
_OFFSET = """list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
                         lambda h, c: (h * 61 + c) % 1073741824)"""

BITMAP_VISITORS_SQL = f"""
WITH {_VIEWS}
SELECT {_HOUR}, count(DISTINCT {_OFFSET}) AS visitors FROM views GROUP BY ALL"""

BITMAP_RUNNING_VISITORS_SQL = f"""
WITH {_VIEWS}, o AS (SELECT *, {_OFFSET} AS off, epoch_s // 3600 AS h FROM views)
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
       ts, user_id, item_id,
       count(DISTINCT off) OVER (PARTITION BY h ORDER BY epoch_s, user_id
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visitors
FROM o"""

VISITOR_COUNT_GAP_SQL = f"""
WITH {_VIEWS}
SELECT {_HOUR}, count(DISTINCT user_id) AS exact_visitors, count(DISTINCT {_OFFSET}) AS bitmap_visitors,
       count(DISTINCT user_id) - count(DISTINCT {_OFFSET}) AS hidden
FROM views GROUP BY ALL"""

UNIQUE_VISITORS_DAILY_SQL = f"""
WITH {_VIEWS}
SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS visitors, count(*) AS views
FROM views GROUP BY ALL"""

UNIQUE_VISITORS_BY_CATEGORY_SQL = f"""
WITH {_VIEWS}
SELECT {_HOUR}, category_id, count(DISTINCT user_id) AS visitors FROM views GROUP BY ALL"""

CATEGORY_VIEW_COUNTS_SQL = f"""
WITH {_VIEWS}, {_SLIDING_VIEWS}
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start,
       make_timestamp(end_s * 1000000) AS window_end, category_id, count(*) AS views
FROM sliding GROUP BY end_s, category_id"""

HOT_ITEMS_BY_CATEGORY_SQL = f"""
WITH {_VIEWS}, {_SLIDING_VIEWS},
counts AS (
  SELECT end_s, category_id, item_id, count(*) AS views FROM sliding
  WHERE category_id IS NOT NULL GROUP BY ALL)
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start,
       make_timestamp(end_s * 1000000) AS window_end, category_id, rank, item_id, views
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY end_s, category_id ORDER BY views DESC, item_id) AS INTEGER) AS rank
      FROM counts) WHERE rank <= 3"""

HOT_ITEMS_DAILY_SQL = f"""
WITH {_VIEWS}, counts AS (SELECT CAST(ts AS DATE) AS day, item_id, count(*) AS views FROM views GROUP BY ALL)
SELECT day, rank, item_id, views
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, item_id) AS INTEGER) AS rank
      FROM counts) WHERE rank <= 10"""

BEHAVIOR_COUNTS_HOURLY_SQL = f"""
SELECT {_HOUR}, behavior, count(*) AS events FROM user_behavior GROUP BY ALL"""

TOP_VIEWERS_HOURLY_SQL = f"""
WITH {_VIEWS}, per_user AS (
  SELECT {_HOUR}, user_id, count(*) AS views, count(DISTINCT item_id) AS items FROM views GROUP BY ALL)
SELECT window_start, window_end, rank, user_id, views, items
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY views DESC, user_id) AS INTEGER) AS rank
      FROM per_user) WHERE rank <= 10"""

REPEAT_VISITORS_DAILY_SQL = """
WITH seen AS (SELECT DISTINCT user_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS d FROM user_behavior WHERE behavior = 'pv'),
per_user AS (
  SELECT days.d AS day, user_id, count(*) AS n
  FROM (SELECT DISTINCT d FROM seen) days JOIN seen ON seen.d BETWEEN days.d - 6 AND days.d GROUP BY ALL)
SELECT day, count(*) AS visitors, count(*) FILTER (WHERE n >= 2) AS repeat_visitors FROM per_user GROUP BY day"""

USER_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS gap FROM user_behavior),
numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 1800)
            OVER (PARTITION BY user_id ORDER BY epoch_s RANGE UNBOUNDED PRECEDING) AS k FROM gaps)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start, make_timestamp(max(epoch_s) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS purchases, count(DISTINCT item_id) AS items
FROM numbered GROUP BY user_id, k"""

ITEM_PURCHASE_FUNNEL_SQL = """
WITH viewed AS (SELECT item_id, user_id, min(epoch_s) AS t FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
carted AS (
  SELECT item_id, user_id, min(epoch_s) AS t FROM user_behavior b JOIN viewed v USING (item_id, user_id)
  WHERE behavior = 'cart' AND epoch_s >= v.t GROUP BY ALL),
bought AS (
  SELECT DISTINCT item_id, user_id FROM user_behavior b JOIN carted c USING (item_id, user_id)
  WHERE behavior = 'buy' AND epoch_s >= c.t)
SELECT item_id, count(*) AS viewers, count(carted.user_id) AS carters, count(bought.user_id) AS buyers
FROM viewed LEFT JOIN carted USING (item_id, user_id) LEFT JOIN bought USING (item_id, user_id) GROUP BY item_id"""
