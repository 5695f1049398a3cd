"""App marketing analytics over the marketing log
(``user_id, behavior, channel, ts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.windows import sliding_counts, tumbling_agg

UNINSTALL = "UNINSTALL"
TOTAL_LABEL = "total"
HOUR = 3600


def exclude_behavior(events: DataFrame, behavior: str = UNINSTALL) -> DataFrame:
    """Drop rows whose behavior is exactly ``behavior``; NULL and other spellings stay."""
    return events.where(~F.col("behavior").eqNullSafe(F.lit(behavior)))


def marketing_by_channel(events: DataFrame, size_s: float = HOUR, slide_s: float = 5) -> DataFrame:
    """Non-uninstall events per channel and behavior for every sliding window."""
    counts = sliding_counts(
        exclude_behavior(events), ["channel", "behavior"], size_s, slide_s, count_col="events"
    )
    return counts.select("window_start", "window_end", "channel", "behavior", "events")


def marketing_total(events: DataFrame, size_s: float = HOUR, slide_s: float = 5) -> DataFrame:
    """All non-uninstall events per sliding window; channel and behavior read 'total'."""
    counts = sliding_counts(exclude_behavior(events), [], size_s, slide_s, count_col="events")
    return counts.select(
        "window_start",
        "window_end",
        F.lit(TOTAL_LABEL).alias("channel"),
        F.lit(TOTAL_LABEL).alias("behavior"),
        "events",
    )


def channel_unique_users(events: DataFrame, size_s: float = HOUR) -> DataFrame:
    """Distinct devices and events per tumbling window and channel, uninstalls excluded."""
    return tumbling_agg(
        exclude_behavior(events),
        ["channel"],
        {"users": F.count_distinct("user_id"), "events": F.count(F.lit(1))},
        size_s,
    )


def approx_channel_unique_users(events: DataFrame, size_s: float = HOUR, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct devices per tumbling window and channel."""
    return tumbling_agg(
        exclude_behavior(events),
        ["channel"],
        {"users_estimate": F.approx_count_distinct("user_id", rsd)},
        size_s,
    )


BROWSE, CLICK, PURCHASE = "BROWSE", "CLICK", "PURCHASE"


def channel_conversion_hourly(events: DataFrame, size_s: float = HOUR) -> DataFrame:
    """Browses, clicks and purchases per tumbling window and channel (exact
    behavior text, uninstalls excluded), with purchases per browse (NULL
    without browses): window_start, window_end, channel, browses, clicks,
    purchases, purchase_rate."""
    b = F.col("behavior")
    counted = tumbling_agg(
        exclude_behavior(events),
        ["channel"],
        {"browses": F.count_if(b == BROWSE), "clicks": F.count_if(b == CLICK), "purchases": F.count_if(b == PURCHASE)},
        size_s,
    )
    return counted.withColumn(
        "purchase_rate", F.when(F.col("browses") > 0, F.col("purchases") / F.col("browses"))
    )
