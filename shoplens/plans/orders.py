"""Order payment analytics over the order log (``order_id, event_type, tx_id, ts``).

* **Timeout pattern**: every creation pairs with the first payment after it
  (same order, in time order with creations first at equal times); a
  payment less than ``limit`` later means paid, otherwise timed out.
* **Status**: per order, the first creation ``c`` and first payment ``p``
  classify the order as paid, paid after the deadline, timed out, or paid
  without a creation record; ``grace`` is the disorder the deadline allows.
* **Delays**: ``p - c`` per order, and its exact or approximate quantiles.

Per-order work first collapses repeated rows to distinct timestamps, so an
order that is sent millions of times costs one row per distinct second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_SECOND, micros, to_micros, utc_day
from ..operators.windows import tumbling_agg

CREATE = "create"
PAY = "pay"
LIMIT_S = 900
GRACE_S = 3
HOUR = 3600

PAID = "paid"
TIMEOUT = "timeout"
PAID_TEXT = "payed success"
TIMEOUT_TEXT = "time out {deadline_ms}"

STATUS_PAID = "order pay success"
STATUS_PAID_LATE = "payed but already timeout"
STATUS_TIMED_OUT = "order time out"
STATUS_NO_CREATE = "payed but not found create log"
MAIN = "main"
SIDE = "side"


def payment_events(orders: DataFrame) -> DataFrame:
    """Order events carrying a transaction id (neither NULL nor empty)."""
    return orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))


def order_timeout_pattern(orders: DataFrame, limit_s: float = LIMIT_S) -> DataFrame:
    """One row per creation row: order_id, create_ts, outcome ('paid' or
    'timeout'), msg ('payed success' or 'time out <deadline epoch ms>')."""
    ev = orders.select("order_id", "event_type", micros("ts").alias("_us"))
    creates = ev.where(F.col("event_type") == CREATE).groupBy("order_id", "_us").agg(F.count(F.lit(1)).alias("_n"))
    pays = ev.where(F.col("event_type") == PAY).select("order_id", "_us").distinct()
    merged = creates.select("order_id", "_us", "_n", F.lit(0).alias("_kind")).unionByName(
        pays.select("order_id", "_us", F.lit(None).cast("long").alias("_n"), F.lit(1).alias("_kind"))
    )
    ahead = Window.partitionBy("order_id").orderBy("_us", "_kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    paired = merged.withColumn("_pay", F.min(F.when(F.col("_kind") == 1, F.col("_us"))).over(ahead)).where(
        F.col("_kind") == 0
    )
    limit = to_micros(limit_s)
    paid = F.col("_pay").isNotNull() & ((F.col("_pay") - F.col("_us")) < limit)
    deadline_ms = ((F.col("_us") + limit) / 1000).cast("long")
    prefix = TIMEOUT_TEXT.split("{deadline_ms}")[0]
    rows = paired.select(
        "order_id",
        F.timestamp_micros("_us").alias("create_ts"),
        F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("outcome"),
        F.when(paid, F.lit(PAID_TEXT)).otherwise(F.concat(F.lit(prefix), deadline_ms.cast("string"))).alias("msg"),
        "_n",
    )
    # one output row per creation row, repeats included
    return rows.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n", "_rep")


def first_create_and_pay(orders: DataFrame) -> DataFrame:
    """Per order: ``c`` and ``p``, the first creation and payment times (microseconds)."""
    return orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == CREATE, micros("ts"))).alias("c"),
        F.min(F.when(F.col("event_type") == PAY, micros("ts"))).alias("p"),
    )


def _status_rows(firsts: DataFrame, limit_s: float, grace_s: float) -> DataFrame:
    limit, grace = to_micros(limit_s), to_micros(grace_s)
    d = F.col("p") - F.col("c")
    both = F.col("c").isNotNull() & F.col("p").isNotNull()
    on_time = both & (d >= -grace) & (d < limit)
    late = both & (d >= limit) & (d <= limit + grace)
    settled = on_time | late

    def row(cond, msg, output):
        return F.when(cond, F.struct(F.lit(msg).alias("msg"), F.lit(output).alias("output")))

    candidates = F.array(
        row(on_time, STATUS_PAID, MAIN),
        row(late, STATUS_PAID_LATE, SIDE),
        row(~settled & F.col("c").isNotNull(), STATUS_TIMED_OUT, SIDE),
        row(~settled & F.col("p").isNotNull(), STATUS_NO_CREATE, SIDE),
    )
    return firsts.select("order_id", "c", "p", F.explode(F.filter(candidates, lambda x: x.isNotNull())).alias("_s"))


def order_pay_status(orders: DataFrame, limit_s: float = LIMIT_S, grace_s: float = GRACE_S) -> DataFrame:
    """Status rows per order: order_id, msg, output ('main' or 'side')."""
    return statuses(first_create_and_pay(orders), limit_s, grace_s)


def statuses(firsts: DataFrame, limit_s: float = LIMIT_S, grace_s: float = GRACE_S) -> DataFrame:
    """``order_pay_status`` from each order's first creation and payment."""
    rows = _status_rows(firsts, limit_s, grace_s)
    return rows.select("order_id", F.col("_s.msg").alias("msg"), F.col("_s.output").alias("output"))


def order_timeouts_hourly(timeouts: DataFrame, size_s: float = HOUR) -> DataFrame:
    """Creations, paid and timed out per tumbling window of the creation time."""
    return tumbling_agg(
        timeouts,
        [],
        {
            "creates": F.count(F.lit(1)),
            "paid": F.count_if(F.col("outcome") == PAID),
            "timed_out": F.count_if(F.col("outcome") == TIMEOUT),
        },
        size_s,
        ts="create_ts",
    )


def order_status_hourly(
    orders: DataFrame, limit_s: float = LIMIT_S, grace_s: float = GRACE_S, size_s: float = HOUR
) -> DataFrame:
    """Orders per status and tumbling window of the order's earliest creation or payment."""
    rows = _status_rows(first_create_and_pay(orders), limit_s, grace_s).select(
        F.timestamp_micros(F.least("c", "p")).alias("ts"), F.col("_s.msg").alias("msg")
    )
    return tumbling_agg(rows, ["msg"], {"orders": F.count(F.lit(1))}, size_s)


def payment_delay(orders: DataFrame) -> DataFrame:
    """Orders with both events: order_id, create_ts, pay_ts, delay_s (may be negative)."""
    firsts = first_create_and_pay(orders).where(F.col("c").isNotNull() & F.col("p").isNotNull())
    return firsts.select(
        "order_id",
        F.timestamp_micros("c").alias("create_ts"),
        F.timestamp_micros("p").alias("pay_ts"),
        F.floor((F.col("p") - F.col("c")) / MICROS_PER_SECOND).cast("long").alias("delay_s"),
    )


# Quantiles as exact fractions num/100 so that ceil(q * n) is exact.
QUANTILES = {"p50": 50, "p90": 90, "p99": 99}


def payment_delay_quantiles(delays: DataFrame) -> DataFrame:
    """Exact nearest-rank quantiles of delay_s per UTC day of creation.

    The q-quantile of n values is the smallest value with at least
    ceil(q * n) values at or below it.  Delays are counted per day and
    distinct value first, so the running count orders distinct delays, not
    orders.
    """
    hist = delays.groupBy(utc_day("create_ts").alias("day"), "delay_s").agg(F.count(F.lit(1)).alias("_c"))
    by_day = Window.partitionBy("day")
    running = by_day.orderBy("delay_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(by_day))
    aggs = [F.first("_n").alias("orders")]
    for name, pct in QUANTILES.items():
        need = F.floor((F.col("_n") * pct + 99) / 100)  # ceil(n * pct / 100), exact for integers
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col("delay_s"))).alias(name))
    return hist.groupBy("day").agg(*aggs)


def approx_payment_delay_quantiles(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of delay_s per UTC day of creation, from a
    mergeable quantile summary (rank error about 1 / accuracy)."""
    qs = [pct / 100 for pct in QUANTILES.values()]
    agg = delays.groupBy(utc_day("create_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("delay_s", qs, accuracy).alias("_q"),
    )
    return agg.select("day", "orders", *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILES)])
