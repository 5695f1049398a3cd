"""Reconciliation of payments with payment-provider receipts.

Payments are order events with a transaction id; receipts are the
provider's records.  Results have one row per outcome:

* ``matched``: a payment and a receipt of the same transaction id;
* ``unmatched_pay`` / ``unmatched_receipt``: a row no counterpart matched,
  with the other side's columns NULL.

Columns: outcome, tx_id, order_id, pay_ts, receipt_ts, pay_channel.

``order_receipt_match`` pairs every payment with every receipt whose time
lies in a band around it (``-before <= receipt - pay <= after``).  The join
key is the transaction id *and* a time bucket: each payment is copied into
the one or two buckets its band touches, so a transaction id repeated
millions of times never forms one join group larger than a bucket.  One full
outer join gives all outcomes, so each log is read once.

``reconcile_one_to_one`` uses each payment and each receipt at most once,
greedily in time order.  A transaction's rows split into independent
*pieces* wherever two consecutive rows are further apart than either wait;
pieces with one payment and one receipt are settled by the band test, and
only pieces with more rows run the greedy walk, one pandas call per piece.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import floor_div, micros, to_micros, utc_day
from ..operators.sequence import carry_forward_max, with_previous
from ..operators.windows import tumbling_agg
from .orders import payment_events

BEFORE_S = 3  # a receipt may come this long before its payment
AFTER_S = 5  # ... or this long after it
BUCKET_S = 60
HOUR = 3600

MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"
OUTCOMES = (MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT)
RESULT_COLUMNS = ["outcome", "tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel"]


def pay_rows(orders: DataFrame) -> DataFrame:
    return payment_events(orders).select("order_id", "tx_id", F.col("ts").alias("pay_ts"))


def receipt_rows(receipts: DataFrame) -> DataFrame:
    return receipts.select("tx_id", "pay_channel", F.col("ts").alias("receipt_ts"))


def _result(df: DataFrame, outcome: str) -> DataFrame:
    cols = {
        "tx_id": F.col("tx_id"),
        "order_id": F.col("order_id") if "order_id" in df.columns else F.lit(None).cast("long"),
        "pay_ts": F.col("pay_ts") if "pay_ts" in df.columns else F.lit(None).cast("timestamp"),
        "receipt_ts": F.col("receipt_ts") if "receipt_ts" in df.columns else F.lit(None).cast("timestamp"),
        "pay_channel": F.col("pay_channel") if "pay_channel" in df.columns else F.lit(None).cast("string"),
    }
    return df.select(F.lit(outcome).alias("outcome"), *[c.alias(n) for n, c in cols.items()])


def order_receipt_match(
    orders: DataFrame,
    receipts: DataFrame,
    before_s: float | None = BEFORE_S,
    after_s: float | None = AFTER_S,
    bucket_s: float = BUCKET_S,
) -> DataFrame:
    """Band join of payments and receipts on tx_id with all three outcomes.
    ``before_s = after_s = None`` matches on tx_id alone (no time limit)."""
    if before_s is None and after_s is None:
        return reconcile_payments_unbounded(orders, receipts)
    before, after = to_micros(before_s), to_micros(after_s)
    bucket = max(to_micros(bucket_s), before + after)  # a payment's band touches two buckets at most
    paid = micros("pay_ts")
    pays = pay_rows(orders).select(
        "*", floor_div(paid - before, bucket).alias("_first"), floor_div(paid + after, bucket).alias("_last")
    )
    pays = pays.withColumn("_bucket", F.explode(F.array_distinct(F.array("_first", "_last")))).alias("p")
    recs = receipt_rows(receipts).withColumn("_bucket", floor_div(micros("receipt_ts"), bucket)).alias("r")
    lag = micros("r.receipt_ts") - micros("p.pay_ts")
    same = (F.col("p.tx_id") == F.col("r.tx_id")) & (F.col("p._bucket") == F.col("r._bucket")) & lag.between(-before, after)
    outcome = (
        F.when(F.col("p.tx_id").isNull(), UNMATCHED_RECEIPT).when(F.col("r.tx_id").isNull(), UNMATCHED_PAY).otherwise(MATCHED)
    )
    rows = pays.join(recs, same, "full").select(
        outcome.alias("outcome"), F.coalesce("p.tx_id", "r.tx_id").alias("tx_id"), "order_id", "pay_ts", "receipt_ts", "pay_channel",
        F.col("p._bucket").eqNullSafe(F.col("_first")).alias("_in_first"),
        F.col("p._bucket").eqNullSafe(F.col("_last")).alias("_in_last"),
    )
    # a payment is unmatched only if it found no receipt in either bucket
    alone = F.least(F.count_if("_in_first"), F.count_if("_in_last"))
    times = F.when(F.col("outcome") == UNMATCHED_PAY, alone).otherwise(F.count("*"))
    counted = rows.groupBy(*RESULT_COLUMNS).agg(times.cast("int").alias("_times"))
    return counted.select(*RESULT_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("_times"))).alias("_copy")).drop("_copy")


def reconcile_payments_unbounded(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Match on tx_id alone: every pair of a shared id, and rows whose id the
    other side lacks."""
    pays, recs = pay_rows(orders), receipt_rows(receipts)
    pairs = pays.join(recs, "tx_id")
    unmatched_pays = pays.join(recs.select("tx_id"), "tx_id", "left_anti")
    unmatched_recs = recs.join(pays.select("tx_id"), "tx_id", "left_anti")
    return (
        _result(pairs, MATCHED)
        .unionByName(_result(unmatched_pays, UNMATCHED_PAY))
        .unionByName(_result(unmatched_recs, UNMATCHED_RECEIPT))
    )


GREEDY_SCHEMA = "outcome string, tx_id string, order_id long, pay_us long, receipt_us long, pay_channel string"


def _greedy_piece(before_us: int, after_us: int):
    """Walk one piece in order; each row takes the earliest waiting row of the
    other side within its reach, else waits."""

    def walk(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values(["_us", "_kind", "order_id", "pay_channel"], na_position="first", kind="stable")
        waiting = {0: deque(), 1: deque()}  # kind 0: payments, kind 1: receipts
        out = []
        for us, kind, order_id, channel in zip(
            piece["_us"].to_numpy(), piece["_kind"].to_numpy(), piece["order_id"], piece["pay_channel"]
        ):
            other = waiting[1 - kind]
            reach = us - (before_us if kind == 0 else after_us)
            while other and other[0][0] < reach:
                # too old for this row, hence for every later row: never matched
                out.append(_unmatched(1 - kind, other.popleft()))
            if other:
                o_us, o_order, o_channel = other.popleft()
                if kind == 0:
                    out.append((MATCHED, order_id, us, o_us, o_channel))
                else:
                    out.append((MATCHED, o_order, o_us, us, channel))
            else:
                waiting[kind].append((us, order_id, channel))
        for kind in (0, 1):
            out.extend(_unmatched(kind, row) for row in waiting[kind])
        frame = pd.DataFrame(out, columns=["outcome", "order_id", "pay_us", "receipt_us", "pay_channel"])
        frame.insert(1, "tx_id", piece["tx_id"].iloc[0])
        for c in ("order_id", "pay_us", "receipt_us"):
            frame[c] = frame[c].astype("Int64")
        return frame

    return walk


def _unmatched(kind: int, row: tuple) -> tuple:
    us, order_id, channel = row
    if kind == 0:
        return (UNMATCHED_PAY, order_id, us, None, None)
    return (UNMATCHED_RECEIPT, None, None, us, channel)


def reconcile_one_to_one(
    orders: DataFrame, receipts: DataFrame, before_s: float = BEFORE_S, after_s: float = AFTER_S
) -> DataFrame:
    """Greedy one-to-one reconciliation; every payment and receipt appears once."""
    before, after = to_micros(before_s), to_micros(after_s)
    rows = pay_rows(orders).select(
        "tx_id", F.col("pay_ts").alias("ts"), F.lit(0).alias("_kind"), "order_id", F.lit(None).cast("string").alias("pay_channel")
    ).unionByName(
        receipt_rows(receipts).select(
            "tx_id", F.col("receipt_ts").alias("ts"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("order_id"), "pay_channel"
        )
    )
    order = [F.asc("ts"), F.asc("_kind"), F.asc_nulls_first("order_id"), F.asc_nulls_first("pay_channel")]
    seq = with_previous(rows, ["tx_id"], order, ["ts"])
    start = F.col("prev_ts").isNull() | ((micros("ts") - micros("prev_ts")) > max(before, after))
    seq = seq.withColumn("_start", F.when(start, micros("ts")))
    pieces = carry_forward_max(seq, ["tx_id"], [*order, F.asc_nulls_last("_start")], "_start", "piece")
    by_piece = Window.partitionBy("tx_id", "piece")
    sized = pieces.withColumn("_pays", F.sum(1 - F.col("_kind")).over(by_piece)).withColumn(
        "_recs", F.sum("_kind").over(by_piece)
    )
    # Pieces missing a side: every row unmatched.  One of each: the band test.
    lonely = sized.where((F.col("_pays") == 0) | (F.col("_recs") == 0))
    lonely_out = lonely.select(
        F.when(F.col("_kind") == 0, F.lit(UNMATCHED_PAY)).otherwise(F.lit(UNMATCHED_RECEIPT)).alias("outcome"),
        "tx_id",
        "order_id",
        F.when(F.col("_kind") == 0, F.col("ts")).alias("pay_ts"),
        F.when(F.col("_kind") == 1, F.col("ts")).alias("receipt_ts"),
        "pay_channel",
    )
    simple = sized.where((F.col("_pays") == 1) & (F.col("_recs") == 1)).groupBy("tx_id", "piece").agg(
        F.max("order_id").alias("order_id"),
        F.max(F.when(F.col("_kind") == 0, F.col("ts"))).alias("pay_ts"),
        F.max(F.when(F.col("_kind") == 1, F.col("ts"))).alias("receipt_ts"),
        F.max("pay_channel").alias("pay_channel"),
    )
    gap = micros("receipt_ts") - micros("pay_ts")
    in_band = (gap >= -before) & (gap <= after)
    simple_out = simple.select(
        F.explode(
            F.when(
                in_band,
                F.array(F.struct(F.lit(MATCHED).alias("o"), F.col("pay_ts").alias("p"), F.col("receipt_ts").alias("r"))),
            ).otherwise(
                F.array(
                    F.struct(F.lit(UNMATCHED_PAY).alias("o"), F.col("pay_ts").alias("p"), F.lit(None).cast("timestamp").alias("r")),
                    F.struct(F.lit(UNMATCHED_RECEIPT).alias("o"), F.lit(None).cast("timestamp").alias("p"), F.col("receipt_ts").alias("r")),
                )
            )
        ).alias("_x"),
        "tx_id",
        "order_id",
        "pay_channel",
    ).select(
        F.col("_x.o").alias("outcome"),
        "tx_id",
        F.when(F.col("_x.p").isNotNull(), F.col("order_id")).alias("order_id"),
        F.col("_x.p").alias("pay_ts"),
        F.col("_x.r").alias("receipt_ts"),
        F.when(F.col("_x.r").isNotNull(), F.col("pay_channel")).alias("pay_channel"),
    )
    busy = sized.where((F.col("_pays") >= 1) & (F.col("_recs") >= 1) & ((F.col("_pays") + F.col("_recs")) > 2))
    walked = (
        busy.select("tx_id", "piece", micros("ts").alias("_us"), "_kind", "order_id", "pay_channel")
        .groupBy("tx_id", "piece")
        .applyInPandas(_greedy_piece(before, after), GREEDY_SCHEMA)
        .select(
            "outcome",
            "tx_id",
            "order_id",
            F.timestamp_micros("pay_us").alias("pay_ts"),
            F.timestamp_micros("receipt_us").alias("receipt_ts"),
            "pay_channel",
        )
    )
    return lonely_out.unionByName(simple_out).unionByName(walked)


def receipt_channel_counts(result: DataFrame, size_s: float = HOUR) -> DataFrame:
    """Matched pairs per tumbling window of the payment time and pay channel."""
    matched = result.where(F.col("outcome") == MATCHED)
    return tumbling_agg(matched, ["pay_channel"], {"matched": F.count(F.lit(1))}, size_s, ts="pay_ts")


def reconciliation_daily(result: DataFrame) -> DataFrame:
    """Rows per UTC day and outcome; a row's day is that of its payment, or of
    its receipt when unmatched."""
    day = utc_day(F.when(F.col("outcome") == UNMATCHED_RECEIPT, F.col("receipt_ts")).otherwise(F.col("pay_ts")))
    return result.groupBy(day.alias("day"), "outcome").agg(F.count(F.lit(1)).alias("rows"))


def order_payment_channels_daily(result: DataFrame) -> DataFrame:
    """Matched pairs per UTC day of payment and pay channel, with the median
    seconds from payment to receipt (the lower one of two middle values)."""
    lag = floor_div(micros("receipt_ts") - micros("pay_ts"), to_micros(1))
    matched = result.where(F.col("outcome") == MATCHED).select(utc_day("pay_ts").alias("day"), "pay_channel", lag.alias("lag_s"))
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_s)").cast("long")
    return matched.groupBy("day", "pay_channel").agg(F.count("*").alias("matched"), median.alias("median_lag_s"))
