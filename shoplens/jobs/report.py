"""The daily report: it reads all six logs of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import report as plan
from .ads import ad_click_log
from .logins import login_log
from .marketing import marketing_log
from .orders import order_log, receipt_log
from .traffic import behavior_log


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, marketing, security and payment totals per UTC day."""
    logs = (behavior_log, marketing_log, ad_click_log, login_log, order_log, receipt_log)
    return plan.daily_report(*(log(spark, data_dir) for log in logs))


# Reference SQL (DuckDB) --------------------------------------------------

_DAY = "CAST(make_timestamp({} * 1000000) AS DATE)"

DAILY_REPORT_SQL = f"""
WITH
ub AS (SELECT {_DAY.format('epoch_s')} AS day, count(*) FILTER (WHERE behavior = 'pv') AS page_views,
              count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS visitors FROM user_behavior GROUP BY 1),
me AS (SELECT {_DAY.format('(epoch_ms // 1000)')} AS day,
              count(*) FILTER (WHERE behavior IS DISTINCT FROM 'UNINSTALL') AS marketing_events
       FROM marketing_events GROUP BY 1),
ac AS (SELECT {_DAY.format('epoch_s')} AS day, count(*) AS ad_clicks FROM ad_clicks GROUP BY 1),
le AS (SELECT {_DAY.format('epoch_s')} AS day, count(*) FILTER (WHERE event_type = 'fail') AS failed_logins
       FROM login_events GROUP BY 1),
oe AS (SELECT {_DAY.format('epoch_s')} AS day, count(*) FILTER (WHERE tx_id <> '') AS payments FROM order_events GROUP BY 1),
re AS (SELECT {_DAY.format('epoch_s')} AS day, count(*) AS receipts FROM receipts GROUP BY 1),
days AS (SELECT day FROM ub UNION SELECT day FROM me UNION SELECT day FROM ac UNION SELECT day FROM le
         UNION SELECT day FROM oe UNION SELECT day FROM re)
SELECT day, coalesce(page_views, 0), coalesce(visitors, 0), coalesce(marketing_events, 0), coalesce(ad_clicks, 0),
       coalesce(failed_logins, 0), coalesce(payments, 0), coalesce(receipts, 0)
FROM days LEFT JOIN ub USING (day) LEFT JOIN me USING (day) LEFT JOIN ac USING (day) LEFT JOIN le USING (day)
     LEFT JOIN oe USING (day) LEFT JOIN re USING (day)
WHERE day IS NOT NULL"""
