"""Daily totals over all six logs in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_day
from .logins import FAIL
from .marketing import UNINSTALL
from .traffic import PAGE_VIEW

TOTALS = ("page_views", "visitors", "marketing_events", "ad_clicks", "failed_logins", "payments", "receipts")


def daily_report(
    clicks: DataFrame, marketing: DataFrame, ad_clicks: DataFrame, logins: DataFrame, orders: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Traffic, marketing, security and payment totals per UTC day on which any log has a row.

    Each log is reduced to one row per day before the days are put together,
    so only these few rows meet.  What a log lacks on a day counts as 0; rows
    without a time belong to no day.
    """
    viewed = F.col("behavior") == PAGE_VIEW

    def by_day(log: DataFrame, **totals: Column) -> DataFrame:
        return log.groupBy(utc_day().alias("day")).agg(*(total.alias(name) for name, total in totals.items()))

    days = [
        by_day(clicks, page_views=F.count_if(viewed), visitors=F.count_distinct(F.when(viewed, F.col("user_id")))),
        by_day(marketing, marketing_events=F.count_if(~F.col("behavior").eqNullSafe(UNINSTALL))),
        by_day(ad_clicks, ad_clicks=F.count("*")),
        by_day(logins, failed_logins=F.count_if(F.col("event_type") == FAIL)),
        by_day(orders, payments=F.count("tx_id")),
        by_day(receipts, receipts=F.count("*")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), days).where("day IS NOT NULL")
    return together.groupBy("day").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS))
