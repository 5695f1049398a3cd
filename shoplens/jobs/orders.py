"""Order payment and reconciliation jobs: they read ``order_events`` and
``receipts`` from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import orders as plan
from ..plans import reconcile
from ..sources import sinks
from ..sources.logs import (
    ORDER_LOG,
    RECEIPT_LOG,
    from_folder,
    read_order_log as _read_orders,
    read_receipt_log as _read_receipts,
    schema_of,
)


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_folder(_read_orders, spark, data_dir, ORDER_LOG)


def receipt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_folder(_read_receipts, spark, data_dir, RECEIPT_LOG)


def read_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order log scan; an empty transaction id becomes NULL."""
    return order_log(spark, data_dir)


def read_receipt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed receipt log scan."""
    return receipt_log(spark, data_dir)


def payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events that carry a transaction id."""
    return plan.payment_events(order_log(spark, data_dir))


TIMEOUT_SCHEMA = schema_of("order_id bigint, create_ts timestamp, outcome string, msg string")
STATUS_SCHEMA = schema_of("order_id bigint, msg string, output string, label string")
# Labels of the two status outputs: paid orders, and the side cases.
STATUS_LABELS = {plan.MAIN: "order timeout with function", plan.SIDE: "timeout"}


def order_timeout_pattern(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each creation paired with the next payment within 15 minutes, or timed
    out; paid and timed-out rows are written as two outputs
    (``outcome=paid``, ``outcome=timeout``) in one pass and read back."""
    path = out_dir or sinks.fresh_dir(spark, "order_timeout_pattern")
    sinks.split_outcomes(plan.order_timeout_pattern(order_log(spark, data_dir)), path, "outcome")
    return sinks.read_split(spark, path, TIMEOUT_SCHEMA, "outcome").select("order_id", "create_ts", "outcome", "msg")


def order_pay_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Paid, paid late, timed out or paid without creation, per order; main
    and side rows are written as two labelled outputs (``output=main``,
    ``output=side``) in one pass and read back."""
    path = out_dir or sinks.fresh_dir(spark, "order_pay_status")
    status = plan.order_pay_status(order_log(spark, data_dir))
    label = F.when(F.col("output") == plan.MAIN, F.lit(STATUS_LABELS[plan.MAIN])).otherwise(F.lit(STATUS_LABELS[plan.SIDE]))
    sinks.split_outcomes(status.withColumn("label", label), path, "output")
    return sinks.read_split(spark, path, STATUS_SCHEMA, "output").select("order_id", "msg", "output")


def order_timeouts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and timed-out creations per UTC hour of creation."""
    return plan.order_timeouts_hourly(plan.order_timeout_pattern(order_log(spark, data_dir)))


def order_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per payment status and UTC hour."""
    return plan.order_status_hourly(order_log(spark, data_dir))


def payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from first creation to first payment, per order."""
    return plan.payment_delay(order_log(spark, data_dir))


def payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact delay quantiles per UTC day of creation."""
    return plan.payment_delay_quantiles(plan.payment_delay(order_log(spark, data_dir)))


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay quantiles per UTC day of creation."""
    return plan.approx_payment_delay_quantiles(plan.payment_delay(order_log(spark, data_dir)))


def _receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.order_receipt_match(order_log(spark, data_dir), receipt_log(spark, data_dir))


def order_receipt_match(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payments and receipts matched within -3..+5 seconds, with unmatched
    rows; matched pairs, unmatched payments and unmatched receipts are
    written as three outputs in one pass and read back."""
    return split_outcomes(spark, data_dir, out_dir or sinks.fresh_dir(spark, "order_receipt_match"))


def reconcile_payments_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and receipts matched by transaction id alone."""
    return reconcile.reconcile_payments_unbounded(order_log(spark, data_dir), receipt_log(spark, data_dir))


def reconcile_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy one-to-one reconciliation of payments and receipts."""
    return reconcile.reconcile_one_to_one(order_log(spark, data_dir), receipt_log(spark, data_dir))


def receipt_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched payments per pay channel and UTC hour."""
    return reconcile.receipt_channel_counts(_receipt_match(spark, data_dir))


def reconciliation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched and unmatched rows per UTC day."""
    return reconcile.reconciliation_daily(_receipt_match(spark, data_dir))


def order_payment_channels_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched payments and median receipt lag per UTC day and pay channel."""
    return reconcile.order_payment_channels_daily(_receipt_match(spark, data_dir))


RESULT_SCHEMA = schema_of(
    "outcome string, tx_id string, order_id bigint, pay_ts timestamp, receipt_ts timestamp, pay_channel string"
)


def split_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route the reconciliation into one folder per outcome and read them back."""
    path = out_dir or sinks.fresh_dir(spark, "split_outcomes")
    sinks.split_outcomes(_receipt_match(spark, data_dir), path)
    back = sinks.read_split(spark, path, RESULT_SCHEMA)
    return back.select(*reconcile.RESULT_COLUMNS)


# Reference SQL (DuckDB) --------------------------------------------------

_TS = "make_timestamp({} * 1000000)"

READ_ORDER_LOG_SQL = f"""
SELECT order_id, event_type, CASE WHEN tx_id = '' THEN NULL ELSE tx_id END AS tx_id, {_TS.format('epoch_s')} AS ts
FROM order_events"""

READ_RECEIPT_LOG_SQL = f"SELECT tx_id, pay_channel, {_TS.format('epoch_s')} AS ts FROM receipts"

PAYMENT_EVENTS_SQL = f"""
SELECT order_id, event_type, tx_id, {_TS.format('epoch_s')} AS ts FROM order_events
WHERE tx_id IS NOT NULL AND tx_id <> ''"""

_PATTERN = """pattern AS (
  SELECT c.order_id, c.epoch_s AS create_s,
         (SELECT min(p.epoch_s) FROM order_events p
          WHERE p.order_id = c.order_id AND p.event_type = 'pay' AND p.epoch_s >= c.epoch_s) AS pay_s
  FROM order_events c WHERE c.event_type = 'create')"""

ORDER_TIMEOUT_PATTERN_SQL = f"""
WITH {_PATTERN}
SELECT order_id, {_TS.format('create_s')} AS create_ts,
       CASE WHEN pay_s - create_s < 900 THEN 'paid' ELSE 'timeout' END AS outcome,
       CASE WHEN pay_s - create_s < 900 THEN 'payed success'
            ELSE 'time out ' || CAST(create_s * 1000 + 900000 AS VARCHAR) END AS msg
FROM pattern"""

ORDER_TIMEOUTS_HOURLY_SQL = f"""
WITH {_PATTERN}
SELECT make_timestamp((create_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((create_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(*) AS creates,
       count(*) FILTER (WHERE pay_s - create_s < 900) AS paid,
       count(*) FILTER (WHERE pay_s IS NULL OR pay_s - create_s >= 900) AS timed_out
FROM pattern GROUP BY ALL"""

_STATUS = """firsts AS (
  SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
         min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
  FROM order_events GROUP BY order_id),
status AS (
  SELECT order_id, least(c, p) AS first_s, 'order pay success' AS msg, 'main' AS output FROM firsts
  WHERE p - c >= -3 AND p - c < 900
  UNION ALL
  SELECT order_id, least(c, p), 'payed but already timeout', 'side' FROM firsts
  WHERE p - c >= 900 AND p - c <= 903
  UNION ALL
  SELECT order_id, least(c, p), 'order time out', 'side' FROM firsts
  WHERE c IS NOT NULL AND NOT coalesce(p - c >= -3 AND p - c <= 903, false)
  UNION ALL
  SELECT order_id, least(c, p), 'payed but not found create log', 'side' FROM firsts
  WHERE p IS NOT NULL AND NOT coalesce(p - c >= -3 AND p - c <= 903, false))"""

ORDER_PAY_STATUS_SQL = f"WITH {_STATUS} SELECT order_id, msg, output FROM status"

ORDER_STATUS_HOURLY_SQL = f"""
WITH {_STATUS}
SELECT make_timestamp((first_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((first_s // 3600 + 1) * 3600 * 1000000) AS window_end, msg, count(*) AS orders
FROM status GROUP BY ALL"""

_DELAY = """delay AS (
  SELECT order_id, c, p, p - c AS delay_s FROM (
    SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
           min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
    FROM order_events GROUP BY order_id) WHERE c IS NOT NULL AND p IS NOT NULL)"""

PAYMENT_DELAY_SQL = f"""
WITH {_DELAY}
SELECT order_id, {_TS.format('c')} AS create_ts, {_TS.format('p')} AS pay_ts, delay_s FROM delay"""

PAYMENT_DELAY_QUANTILES_SQL = f"""
WITH {_DELAY}, ranked AS (
  SELECT CAST({_TS.format('c')} AS DATE) AS day, delay_s,
         row_number() OVER (PARTITION BY CAST({_TS.format('c')} AS DATE) ORDER BY delay_s) AS k,
         count(*) OVER (PARTITION BY CAST({_TS.format('c')} AS DATE)) AS n
  FROM delay)
SELECT day, max(n) AS orders,
       min(delay_s) FILTER (WHERE k >= (n * 50 + 99) // 100) AS p50,
       min(delay_s) FILTER (WHERE k >= (n * 90 + 99) // 100) AS p90,
       min(delay_s) FILTER (WHERE k >= (n * 99 + 99) // 100) AS p99
FROM ranked GROUP BY day"""

_PAYS = "pays AS (SELECT order_id, tx_id, epoch_s AS p FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> '')"
_RECS = "recs AS (SELECT tx_id, pay_channel, epoch_s AS r FROM receipts)"

_MATCH = f"""{_PAYS}, {_RECS},
pairs AS (SELECT p.order_id, p.tx_id, p.p, r.r, r.pay_channel FROM pays p JOIN recs r
          ON p.tx_id = r.tx_id AND r.r - p.p BETWEEN -3 AND 5),
result AS (
  SELECT 'matched' AS outcome, tx_id, order_id, p, r, pay_channel FROM pairs
  UNION ALL
  SELECT 'unmatched_pay', tx_id, order_id, p, NULL, NULL FROM pays
  WHERE NOT EXISTS (SELECT 1 FROM recs WHERE recs.tx_id = pays.tx_id AND recs.r - pays.p BETWEEN -3 AND 5)
  UNION ALL
  SELECT 'unmatched_receipt', tx_id, NULL, NULL, r, pay_channel FROM recs
  WHERE NOT EXISTS (SELECT 1 FROM pays WHERE recs.tx_id = pays.tx_id AND recs.r - pays.p BETWEEN -3 AND 5))"""

_RESULT_COLS = f"""outcome, tx_id, order_id, {_TS.format('p')} AS pay_ts, {_TS.format('r')} AS receipt_ts, pay_channel"""

ORDER_RECEIPT_MATCH_SQL = f"WITH {_MATCH} SELECT {_RESULT_COLS} FROM result"
SPLIT_OUTCOMES_SQL = ORDER_RECEIPT_MATCH_SQL

RECONCILE_PAYMENTS_UNBOUNDED_SQL = f"""
WITH {_PAYS}, {_RECS}, result AS (
  SELECT 'matched' AS outcome, p.tx_id, p.order_id, p.p, r.r, r.pay_channel FROM pays p JOIN recs r USING (tx_id)
  UNION ALL
  SELECT 'unmatched_pay', tx_id, order_id, p, NULL, NULL FROM pays WHERE tx_id NOT IN (SELECT tx_id FROM recs)
  UNION ALL
  SELECT 'unmatched_receipt', tx_id, NULL, NULL, r, pay_channel FROM recs WHERE tx_id NOT IN (SELECT tx_id FROM pays))
SELECT {_RESULT_COLS} FROM result"""

RECEIPT_CHANNEL_COUNTS_SQL = f"""
WITH {_MATCH}
SELECT make_timestamp((p // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((p // 3600 + 1) * 3600 * 1000000) AS window_end, pay_channel, count(*) AS matched
FROM result WHERE outcome = 'matched' GROUP BY ALL"""

RECONCILIATION_DAILY_SQL = f"""
WITH {_MATCH}
SELECT CAST({_TS.format("CASE WHEN outcome = 'unmatched_receipt' THEN r ELSE p END")} AS DATE) AS day,
       outcome, count(*) AS rows
FROM result GROUP BY ALL"""

ORDER_PAYMENT_CHANNELS_DAILY_SQL = f"""
WITH {_MATCH}, ranked AS (
  SELECT CAST({_TS.format('p')} AS DATE) AS day, pay_channel, r - p AS lag_s,
         row_number() OVER (PARTITION BY p // 86400, pay_channel ORDER BY r - p) AS k,
         count(*) OVER (PARTITION BY p // 86400, pay_channel) AS n
  FROM result WHERE outcome = 'matched')
SELECT day, pay_channel, n AS matched, lag_s AS median_lag_s FROM ranked WHERE k = (n + 1) // 2"""
