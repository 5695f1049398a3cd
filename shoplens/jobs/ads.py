"""Ad click jobs: each reads ``ad_clicks`` from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import ads as plan
from ..plans.traffic import keep_behavior
from ..sources import sinks
from ..sources.logs import AD_CLICK_LOG, from_folder, read_ad_click_log as _read, schema_of
from .traffic import behavior_log

COUNTS_SCHEMA = schema_of("window_start timestamp, window_end timestamp, province string, clicks bigint, label string")


def ad_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_folder(_read, spark, data_dir, AD_CLICK_LOG)


def read_ad_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ad click log scan."""
    return ad_click_log(spark, data_dir)


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per province, 1 hour windows sliding by 5 seconds."""
    return plan.ad_clicks_by_province(ad_click_log(spark, data_dir))


def ad_clicks_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per UTC hour, province and city."""
    return plan.ad_clicks_by_city(ad_click_log(spark, data_dir))


def approx_unique_ad_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clicking users per UTC hour and province."""
    return plan.approx_unique_ad_clickers(ad_click_log(spark, data_dir))


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 ads per province, 1 hour windows sliding by 5 minutes."""
    return plan.top_ads_by_province(ad_click_log(spark, data_dir))


def daily_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user and UTC day, flagged past the daily cap."""
    return plan.daily_user_clicks(ad_click_log(spark, data_dir))


def click_cap_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warning per user and UTC day past 100 clicks."""
    return plan.click_cap_warnings(ad_click_log(spark, data_dir))


def click_cap_warnings_per_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warning per user, ad and UTC day past 100 clicks on that ad."""
    return plan.click_cap_warnings_per_ad(ad_click_log(spark, data_dir))


def screened_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province counts per sliding window without capped users' later clicks."""
    return plan.screened_ad_clicks(ad_click_log(spark, data_dir))


# Labels of the screening job's two outputs.
WARNINGS_LABEL = "black list"
COUNTS_LABEL = "result list"


def ad_clicks_with_blacklist(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The screening job: click-cap warnings written under ``<out>/black list``
    and province counts over the forwarded clicks under ``<out>/result list``,
    each labelled; returns the counts read back."""
    path = out_dir or sinks.fresh_dir(spark, "ad_clicks_with_blacklist")
    counts, warnings = plan.ad_clicks_with_blacklist(ad_click_log(spark, data_dir))
    sinks.write_results(warnings, f"{path}/{WARNINGS_LABEL}", WARNINGS_LABEL)
    sinks.write_results(counts, f"{path}/{COUNTS_LABEL}", COUNTS_LABEL)
    back = spark.read.schema(COUNTS_SCHEMA).parquet(f"{path}/{COUNTS_LABEL}")
    return back.select("window_start", "window_end", "province", "clicks")


def ad_click_city_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, users, provinces and cities per ad and UTC day."""
    return plan.ad_click_city_spread(ad_click_log(spark, data_dir))


def ad_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per ad and the purchases that followed within a day."""
    purchases = keep_behavior(behavior_log(spark, data_dir), "buy")
    return plan.ad_attribution(ad_click_log(spark, data_dir), purchases)


# Reference SQL (DuckDB) --------------------------------------------------

_TS = "make_timestamp(epoch_s * 1000000)"
_HOUR = """make_timestamp((epoch_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end"""

READ_AD_CLICK_LOG_SQL = f"SELECT user_id, ad_id, province, city, {_TS} AS ts FROM ad_clicks"

# Every click lies in 720 windows of 1 hour sliding by 5 seconds.
_PROVINCE_COUNTS = """
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start, make_timestamp(end_s * 1000000) AS window_end,
       province, count(*) AS clicks
FROM (SELECT province, (epoch_s // 5 + 1 + j) * 5 AS end_s FROM {source}, range(0, 720) t(j))
GROUP BY end_s, province"""

AD_CLICKS_BY_PROVINCE_SQL = _PROVINCE_COUNTS.format(source="ad_clicks")
AD_CLICKS_WITH_BLACKLIST_SQL = AD_CLICKS_BY_PROVINCE_SQL

AD_CLICKS_BY_CITY_SQL = f"SELECT {_HOUR}, province, city, count(*) AS clicks FROM ad_clicks GROUP BY ALL"

TOP_ADS_BY_PROVINCE_SQL = """
WITH counts AS (
  SELECT end_s, province, ad_id, count(*) AS clicks
  FROM (SELECT province, ad_id, (epoch_s // 300 + 1 + j) * 300 AS end_s FROM ad_clicks, range(0, 12) t(j))
  GROUP BY ALL)
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start, make_timestamp(end_s * 1000000) AS window_end,
       province, rank, ad_id, clicks
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY end_s, province ORDER BY clicks DESC, ad_id) AS INTEGER) AS rank
      FROM counts) WHERE rank <= 3"""

DAILY_USER_CLICKS_SQL = f"""
SELECT user_id, CAST({_TS} AS DATE) AS day, count(*) AS clicks, count(DISTINCT ad_id) AS ads,
       count(*) >= 102 AS over_cap
FROM ad_clicks GROUP BY ALL"""

_NUMBERED = f"""numbered AS (
  SELECT *, CAST({_TS} AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id, CAST({_TS} AS DATE)
                            ORDER BY epoch_s, ad_id, province NULLS FIRST, city NULLS FIRST) AS n
  FROM ad_clicks)"""

CLICK_CAP_WARNINGS_SQL = f"""
WITH {_NUMBERED}
SELECT user_id, day, ad_id, {_TS} AS ts, 'Click over 100 times today.' AS msg FROM numbered WHERE n = 102"""

CLICK_CAP_WARNINGS_PER_AD_SQL = f"""
WITH numbered AS (
  SELECT *, CAST({_TS} AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST({_TS} AS DATE)
                            ORDER BY epoch_s, province NULLS FIRST, city NULLS FIRST) AS n
  FROM ad_clicks)
SELECT user_id, ad_id, day, {_TS} AS ts, 'Click over 100 times today.' AS msg FROM numbered WHERE n = 102"""

SCREENED_AD_CLICKS_SQL = f"""
WITH {_NUMBERED}, kept AS (SELECT * FROM numbered WHERE n < 102)
""" + _PROVINCE_COUNTS.format(source="kept")

AD_CLICK_CITY_SPREAD_SQL = f"""
SELECT ad_id, CAST({_TS} AS DATE) AS day, count(*) AS clicks, count(DISTINCT user_id) AS users,
       count(DISTINCT province) AS provinces, count(DISTINCT city) AS cities
FROM ad_clicks GROUP BY ALL"""

AD_ATTRIBUTION_SQL = """
WITH credited AS (
  SELECT b.user_id, (SELECT c.ad_id FROM ad_clicks c
                     WHERE c.user_id = b.user_id AND b.epoch_s - c.epoch_s BETWEEN 0 AND 86400
                     ORDER BY c.epoch_s DESC, c.ad_id LIMIT 1) AS ad_id
  FROM user_behavior b WHERE behavior = 'buy'),
sales AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credited GROUP BY ad_id)
SELECT ad_id, clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM (SELECT ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ad_id) LEFT JOIN sales USING (ad_id)"""
