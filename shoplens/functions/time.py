"""Event-time arithmetic on ``TimestampType`` columns.

All arithmetic is done on exact integer microseconds since the epoch, so
window bounds and UTC days never depend on the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
AT_BOUND_S = 0.001  # Spark drops rows at the watermark; a row exactly at the tolerance is still in time


def to_micros(duration: float | int | timedelta) -> int:
    """A duration in seconds (or a timedelta) as whole microseconds."""
    if isinstance(duration, timedelta):
        return duration // timedelta(microseconds=1)
    return int(round(duration * MICROS_PER_SECOND))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column, n: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def micros(ts: str | Column = "ts") -> Column:
    return F.unix_micros(col_of(ts))


def utc_day(ts: str | Column = "ts") -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(micros(ts), MICROS_PER_DAY).cast("int"))


def window_bounds(ts: str | Column, size_s: float, prefix: str = "window") -> list[Column]:
    """Start and end of the epoch-aligned tumbling window holding ``ts``."""
    size = to_micros(size_s)
    start = floor_div(micros(ts), size) * F.lit(size)
    return [
        F.timestamp_micros(start).alias(f"{prefix}_start"),
        F.timestamp_micros(start + F.lit(size)).alias(f"{prefix}_end"),
    ]


def utc_text(ts: str | Column, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session zone."""
    wall = F.timestamp_add("MICROSECOND", micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def with_event_time(df: DataFrame, epoch_col: str, unit: str = "s", out: str = "ts") -> DataFrame:
    """Attach event time from an epoch column in seconds (``unit="s"``) or
    milliseconds (``unit="ms"``)."""
    raw = F.col(epoch_col)
    return df.withColumn(out, F.timestamp_millis(raw) if unit == "ms" else F.timestamp_seconds(raw))


def with_watermark(df: DataFrame, delay_s: float = 0, ts: str = "ts") -> DataFrame:
    """Event-time watermark: ascending time (``delay_s=0``) or a bounded
    disorder of ``delay_s`` seconds; state behind it is dropped."""
    return df.withWatermark(ts, f"{to_micros(delay_s)} microseconds")
