"""App marketing jobs: each reads ``marketing_events`` from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import marketing as plan
from ..sources.logs import MARKETING_LOG, from_folder, read_marketing_log as _read


def marketing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_folder(_read, spark, data_dir, MARKETING_LOG)


def read_marketing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed marketing log scan, event time with milliseconds."""
    return marketing_log(spark, data_dir)


def exclude_uninstalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing events other than uninstalls."""
    return plan.exclude_behavior(marketing_log(spark, data_dir))


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per channel and behavior, 1 hour windows sliding by 5 seconds."""
    return plan.marketing_by_channel(marketing_log(spark, data_dir))


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All non-uninstall events, 1 hour windows sliding by 5 seconds."""
    return plan.marketing_total(marketing_log(spark, data_dir))


def channel_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per UTC hour and channel."""
    return plan.channel_unique_users(marketing_log(spark, data_dir))


def approx_channel_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per UTC hour and channel."""
    return plan.approx_channel_unique_users(marketing_log(spark, data_dir))


def channel_conversion_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browses, clicks, purchases and purchase rate per UTC hour and channel."""
    return plan.channel_conversion_hourly(marketing_log(spark, data_dir))


# Reference SQL (DuckDB) --------------------------------------------------

_USED = """used AS (
  SELECT user_id, behavior, channel, epoch_ms FROM marketing_events
  WHERE behavior IS DISTINCT FROM 'UNINSTALL')"""

# Every event lies in 720 windows of 1 hour sliding by 5 seconds.
_SLIDING = """sliding AS (
  SELECT u.*, (epoch_ms // 5000 + 1 + j) * 5000 AS end_ms FROM used u, range(0, 720) t(j))"""

_HOUR = """make_timestamp((epoch_ms // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp((epoch_ms // 3600000 + 1) * 3600000 * 1000) AS window_end"""

READ_MARKETING_LOG_SQL = """
SELECT user_id, behavior, channel, make_timestamp(epoch_ms * 1000) AS ts FROM marketing_events"""

EXCLUDE_UNINSTALLS_SQL = f"""
WITH {_USED} SELECT user_id, behavior, channel, make_timestamp(epoch_ms * 1000) AS ts FROM used"""

MARKETING_BY_CHANNEL_SQL = f"""
WITH {_USED}, {_SLIDING}
SELECT make_timestamp((end_ms - 3600000) * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
       channel, behavior, count(*) AS events
FROM sliding GROUP BY end_ms, channel, behavior"""

MARKETING_TOTAL_SQL = f"""
WITH {_USED}, {_SLIDING}
SELECT make_timestamp((end_ms - 3600000) * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
       'total' AS channel, 'total' AS behavior, count(*) AS events
FROM sliding GROUP BY end_ms"""

CHANNEL_UNIQUE_USERS_SQL = f"""
WITH {_USED}
SELECT {_HOUR}, channel, count(DISTINCT user_id) AS users, count(*) AS events FROM used GROUP BY ALL"""

CHANNEL_CONVERSION_HOURLY_SQL = f"""
WITH {_USED}
SELECT {_HOUR}, channel,
       count(*) FILTER (WHERE behavior = 'BROWSE') AS browses,
       count(*) FILTER (WHERE behavior = 'CLICK') AS clicks,
       count(*) FILTER (WHERE behavior = 'PURCHASE') AS purchases,
       CASE WHEN count(*) FILTER (WHERE behavior = 'BROWSE') > 0
            THEN count(*) FILTER (WHERE behavior = 'PURCHASE') / count(*) FILTER (WHERE behavior = 'BROWSE') END
         AS purchase_rate
FROM used GROUP BY ALL"""
