"""Neighbour and carry-forward operators over per-key event sequences.

Pattern detectors look at each event's predecessor in a key's time order.
A window partitioned by the key alone would put a key under constant
attack into one task.  These operators partition by key *and* a time bucket
(the first order column is the event time, so buckets follow the order),
and repair the first row of each bucket from a small per-bucket summary:
the last row of the key's previous non-empty bucket, found with a window
over that key's buckets (one row per bucket, bounded by the time span).
Where only a recent predecessor matters, ``with_recent`` does without that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import floor_div, micros, to_micros

DEFAULT_BUCKET_S = 3600


def _bucketed(df: DataFrame, ts: str, bucket_s: float) -> DataFrame:
    return df.withColumn("_b", floor_div(micros(ts), to_micros(bucket_s)))


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    carry: list[str],
    ts: str = "ts",
    bucket_s: float = DEFAULT_BUCKET_S,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the preceding row of the same
    key in ``order`` (whose first column must be ``ts``); NULL for the first
    row of a key.  Keys must not be NULL."""
    b = _bucketed(df, ts, bucket_s)
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    b = b.select(
        "*",
        (F.row_number().over(w) == 1).alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        *[F.lag(c).over(w).alias(prefix + c) for c in carry],
    )
    wb = Window.partitionBy(*keys).orderBy("_b")
    boundary = b.where("_last").select(
        *keys, "_b", *[F.lag(c).over(wb).alias(f"_p_{c}") for c in carry]
    )
    joined = b.join(boundary, [*keys, "_b"], "left")
    fixed = [
        F.when(F.col("_first"), F.col(f"_p_{c}")).otherwise(F.col(prefix + c)).alias(prefix + c)
        for c in carry
    ]
    helpers = {"_b", "_first", "_last", *(prefix + c for c in carry), *(f"_p_{c}" for c in carry)}
    return joined.select(*[c for c in df.columns if c not in helpers], *fixed)


def with_recent(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    carry: list[str],
    within_s: float,
    ts: str = "ts",
    bucket_s: float = DEFAULT_BUCKET_S,
    prefix: str = "prev_",
) -> DataFrame:
    """``with_previous`` where only rows at most ``within_s`` before count; an
    earlier one may be given or left out.

    The last rows of a bucket go along into the next one, so rows are dealt out
    and put in order once, without a join."""
    bucket, within = to_micros(max(bucket_s, within_s)), to_micros(within_s)
    own = floor_div(micros(ts), bucket)
    both = F.array(F.struct(own.alias("_b"), F.lit(False).alias("_again")), F.struct((own + 1).alias("_b"), F.lit(True).alias("_again")))
    near_end = F.coalesce(micros(ts) + within >= (own + 1) * bucket, F.lit(False))
    dealt = df.select("*", F.inline(F.slice(both, F.lit(1), F.when(near_end, 2).otherwise(1))))
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    found = dealt.select(*df.columns, "_again", *[F.lag(c).over(w).alias(prefix + c) for c in carry])
    return found.where(~F.col("_again")).drop("_again")


def carry_forward_max(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    value: str,
    out: str,
    ts: str = "ts",
    bucket_s: float = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Add ``out``: the largest non-NULL ``value`` at or before each row of the
    same key in ``order``.  For a value that grows along the order (such as
    the start time of the current run) this is its most recent value."""
    b = _bucketed(df, ts, bucket_s)
    w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_local", F.max(value).over(w))
    per_bucket = b.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, "_b", F.max("_bmax").over(earlier).alias("_carry"))
    joined = b.join(per_bucket, [*keys, "_b"], "left")
    return joined.select(*df.columns, F.coalesce("_local", "_carry").alias(out))
