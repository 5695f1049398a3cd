"""Streaming jobs: read log folders as streams, write results through a checkpoint.

Each ``start_*`` function reads the folder(s) that receive a log's files,
applies the streaming analysis, and starts a query that writes to
``out_dir`` with its state and progress in ``checkpoint``.  Restarting a job
with the same checkpoint resumes it without losing or repeating output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import AT_BOUND_S, with_watermark
from ..operators.topk import top_counts
from ..plans import marketing, traffic
from ..plans.orders import payment_events
from ..plans.reconcile import MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT
from ..sources.logs import (
    AD_CLICK_LOG,
    BEHAVIOR_LOG,
    LOGIN_LOG,
    MARKETING_LOG,
    ORDER_LOG,
    RECEIPT_LOG,
    read_log_stream,
)
from ..sources.logs import schema_of
from ..sources.sinks import with_utc_day
from . import counts, detectors, runner, steps

HOUR = 3600
DISORDER_S = 3 + AT_BOUND_S  # how far logins and orders may be out of order


def start_page_views(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Hourly page views, each hour written once after it closes."""
    views = traffic.page_view_rows(read_log_stream(spark, BEHAVIOR_LOG, source))
    return runner.to_parquet(counts.page_views(views), out_dir, checkpoint, trigger=trigger)


def start_unique_visitors(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Hourly distinct viewers, each hour written once after it closes."""
    views = traffic.page_view_rows(read_log_stream(spark, BEHAVIOR_LOG, source))
    return runner.to_parquet(counts.unique_visitors(views), out_dir, checkpoint, trigger=trigger)


def start_marketing_by_channel(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Non-uninstall events per channel and behavior, 1 hour windows sliding by 5 seconds."""
    events = marketing.exclude_behavior(read_log_stream(spark, MARKETING_LOG, source))
    counted = counts.sliding_counts(["channel", "behavior"], HOUR, 5, "events")
    return steps.to_parquet(events, counted, out_dir, checkpoint, trigger=trigger)


def start_marketing_total(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """All non-uninstall events, 1 hour windows sliding by 5 seconds, labelled 'total'."""
    events = marketing.exclude_behavior(read_log_stream(spark, MARKETING_LOG, source))
    label = F.lit(marketing.TOTAL_LABEL)

    def write(counted: DataFrame, batch_id: int) -> None:
        labelled = counted.select("window_start", "window_end", label.alias("channel"), label.alias("behavior"), "events")
        runner.write_batch(labelled, out_dir, batch_id)

    return steps.start(events, counts.sliding_counts([], HOUR, 5, "events"), write, checkpoint, trigger=trigger)


PROVINCE_COUNTS = counts.sliding_counts(["province"], HOUR, 5, "clicks")


def start_ad_clicks_by_province(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Clicks per province, 1 hour windows sliding by 5 seconds."""
    clicks = read_log_stream(spark, AD_CLICK_LOG, source)
    return steps.to_parquet(clicks, PROVINCE_COUNTS, out_dir, checkpoint, trigger=trigger)


def start_hot_items(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, n: int = 3, lateness_s: float = 60,
    trigger="availableNow",
) -> StreamingQuery:
    """Top ``n`` items per 1 hour window sliding by 5 minutes, accepting views
    up to ``lateness_s`` late.  All item counts of a window are final in the
    micro-batch that closes it, so each batch ranks the windows it closes and
    writes one complete ranking per window."""
    views = traffic.page_view_rows(read_log_stream(spark, BEHAVIOR_LOG, source))

    def rank(batch: DataFrame, batch_id: int) -> None:
        ranked = top_counts(batch, ["window_end"], "views", "item_id", n)
        runner.write_batch(ranked.select("window_start", "window_end", "rank", "item_id", "views"), out_dir, batch_id)

    return steps.start(views, counts.sliding_counts(["item_id"], HOUR, 300, "views", first=n), rank, checkpoint, lateness_s, trigger)


def start_bitmap_running_visitors(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger="availableNow"
) -> StreamingQuery:
    """Running bitmap visitor counts per hour, updated every micro-batch.

    Each batch writes the bucket bitmaps it changed (``<out_dir>/buckets``)
    and, for every hour it touched, the hour's count so far
    (``<out_dir>/counts``), the sum of the latest value of each bucket (a
    bucket's count of set bits only grows, so the latest is the largest).
    The number of touched hours per batch is small (open hours plus the
    lateness), and it is the only thing collected to the driver."""
    views = traffic.page_view_rows(read_log_stream(spark, BEHAVIOR_LOG, source))
    updates = counts.bitmap_bucket_updates(views)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        session = batch.sparkSession
        tagged = batch.withColumn("hour", F.unix_seconds("window_start"))
        runner.write_batch(tagged, f"{out_dir}/buckets", batch_id, partition_by=["hour"])
        touched = [r.hour for r in tagged.select("hour").distinct().collect()]
        if not touched:
            return
        # Only the touched hours are read back (partition pruning on hour),
        # so the work per batch does not grow with the stream's history.
        history = session.read.option("basePath", f"{out_dir}/buckets").parquet(f"{out_dir}/buckets").where(
            F.col("hour").isin(touched) & (F.col("batch") <= batch_id)
        )
        latest = history.groupBy("window_start", "window_end", "bucket").agg(F.max("bits").alias("bits"))
        totals = latest.groupBy("window_start", "window_end").agg(F.sum("bits").cast("long").alias("visitors"))
        runner.write_batch(totals.withColumn("version", F.lit(batch_id).cast("long")), f"{out_dir}/counts", batch_id)

    return runner.to_batches(updates, publish, checkpoint, output_mode="update", trigger=trigger)


def start_behavior_log_ingest(spark: SparkSession, source: str, table_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Append the clickstream, every row once, to a table partitioned by UTC day."""
    rows = with_utc_day(read_log_stream(spark, BEHAVIOR_LOG, source))
    return runner.to_parquet(rows, table_dir, checkpoint, partition_by=["day"], trigger=trigger)


# -- keyed detectors ----------------------------------------------------------


def start_login_fail_pairs(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Consecutive failed logins within 2 s, tolerating 3 s of disorder."""
    events = read_log_stream(spark, LOGIN_LOG, source)
    return steps.to_parquet(events, detectors.login_fail_pairs(), out_dir, checkpoint, DISORDER_S, trigger)


def start_login_fail_bursts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Failed-login bursts, tolerating 3 s of disorder."""
    events = read_log_stream(spark, LOGIN_LOG, source)
    return steps.to_parquet(events, detectors.login_fail_bursts(), out_dir, checkpoint, DISORDER_S, trigger)


def start_order_timeout_pattern(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Paid and timed-out creations, written to ``outcome=paid`` and ``outcome=timeout`` of each micro-batch."""
    orders = read_log_stream(spark, ORDER_LOG, source)

    def write(judged: DataFrame, batch_id: int) -> None:
        runner.write_batch(judged, out_dir, batch_id, partition_by=["outcome"])

    return steps.start(orders, detectors.order_timeout_pattern(), write, checkpoint, DISORDER_S, trigger)


def start_order_pay_status(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Order status rows, written to ``output=main`` and ``output=side`` of each micro-batch.

    What was written tells which later creations and payments are repeats."""
    orders = read_log_stream(spark, ORDER_LOG, source)

    def write(judged: DataFrame, batch_id: int) -> None:
        runner.write_batch(judged, out_dir, batch_id, partition_by=["output"])

    def unsettled(rows: DataFrame, batch_id: int) -> DataFrame:
        written = rows.sparkSession.read.schema(schema_of("order_id BIGINT, msg STRING, output STRING, batch BIGINT")).parquet(out_dir)
        return detectors.without_known_events(rows, written.where(F.col("batch") < batch_id))

    return steps.start(orders, detectors.order_statuses(), write, checkpoint, DISORDER_S, trigger, unsettled)


def start_click_cap_warnings(spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Click-cap warnings, one per user and UTC day."""
    clicks = read_log_stream(spark, AD_CLICK_LOG, source)
    return steps.to_parquet(clicks, detectors.click_cap_warnings(), out_dir, checkpoint, AT_BOUND_S, trigger)


def start_ad_clicks_with_blacklist(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, trigger="availableNow"
) -> list[StreamingQuery]:
    """The screening job as two queries over one source: province counts of
    the forwarded clicks under ``<out_dir>/result list`` and warnings under
    ``<out_dir>/black list``, each with its own checkpoint."""
    clicks = read_log_stream(spark, AD_CLICK_LOG, source)

    def start(analysis: steps.Analysis, label: str, delay_s: float) -> StreamingQuery:
        def write(rows: DataFrame, batch_id: int) -> None:
            runner.write_batch(rows.withColumn("label", F.lit(label)), f"{out_dir}/{label}", batch_id)

        return steps.start(clicks, analysis, write, f"{checkpoint}/{label}", delay_s, trigger)

    return [start(PROVINCE_COUNTS, "result list", 0), start(detectors.click_cap_warnings(), "black list", AT_BOUND_S)]


# -- reconciliation -------------------------------------------------------------


def reconcile_stream(orders: DataFrame, receipts: DataFrame, before_s: float = 3, after_s: float = 5, delay_s: float = 3) -> DataFrame:
    """Stream-stream band join of payments and receipts (full outer).  Each
    side keeps a row only until the other side's watermark passes its band;
    unmatched rows are emitted then."""
    pays = with_watermark(
        payment_events(orders).select(F.col("tx_id").alias("p_tx"), "order_id", F.col("ts").alias("pay_ts")),
        delay_s + AT_BOUND_S,
        "pay_ts",
    )
    recs = with_watermark(
        receipts.select(F.col("tx_id").alias("r_tx"), "pay_channel", F.col("ts").alias("receipt_ts")),
        delay_s + AT_BOUND_S,
        "receipt_ts",
    )
    cond = (
        (F.col("p_tx") == F.col("r_tx"))
        & (F.col("receipt_ts") >= F.col("pay_ts") - F.expr(f"INTERVAL {int(before_s)} SECONDS"))
        & (F.col("receipt_ts") <= F.col("pay_ts") + F.expr(f"INTERVAL {int(after_s)} SECONDS"))
    )
    joined = pays.join(recs, cond, "full_outer")
    outcome = (
        F.when(F.col("p_tx").isNotNull() & F.col("r_tx").isNotNull(), F.lit(MATCHED))
        .when(F.col("p_tx").isNotNull(), F.lit(UNMATCHED_PAY))
        .otherwise(F.lit(UNMATCHED_RECEIPT))
    )
    return joined.select(
        outcome.alias("outcome"),
        F.coalesce("p_tx", "r_tx").alias("tx_id"),
        "order_id",
        "pay_ts",
        "receipt_ts",
        "pay_channel",
    )


def start_order_receipt_match(
    spark: SparkSession, order_source: str, receipt_source: str, out_dir: str, checkpoint: str, trigger="availableNow"
) -> StreamingQuery:
    """Reconciliation of two streams, written to one folder per outcome."""
    result = reconcile_stream(read_log_stream(spark, ORDER_LOG, order_source), read_log_stream(spark, RECEIPT_LOG, receipt_source))
    return runner.to_parquet(result, out_dir, checkpoint, partition_by=["outcome"], trigger=trigger)


# -- screened clicks: a detector stage feeding a counting stage ---------------

FORWARDED_CLICKS = "user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts TIMESTAMP"


def start_click_screen(spark: SparkSession, source: str, forwarded_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Stage 1: write the clicks the daily cap lets through, one folder per
    micro-batch under ``forwarded_dir`` (replayed batches overwrite their own)."""
    clicks = read_log_stream(spark, AD_CLICK_LOG, source)
    return steps.to_parquet(clicks, detectors.click_cap_screen(), forwarded_dir, checkpoint, AT_BOUND_S, trigger)


def start_screened_counts(spark: SparkSession, forwarded_dir: str, out_dir: str, checkpoint: str, trigger="availableNow") -> StreamingQuery:
    """Stage 2: province counts in 1 hour windows sliding by 5 seconds over the forwarded clicks."""
    forwarded = (
        spark.readStream.schema(schema_of(FORWARDED_CLICKS))
        .option("recursiveFileLookup", "true")
        .parquet(forwarded_dir)
    )
    return steps.to_parquet(forwarded, PROVINCE_COUNTS, out_dir, checkpoint, trigger=trigger)


# -- live leaderboards ---------------------------------------------------------


def start_hot_items_live(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, n: int = 3, lateness_s: float = 60,
    trigger="availableNow",
) -> StreamingQuery:
    """Publish a revised top-``n`` leaderboard for every window whose counts a
    micro-batch changed, including changes by views up to ``lateness_s`` late.

    Each leaderboard ranks all items of its window as known by then.
    Leaderboards are written per batch as ``version`` rows; the latest version
    of a window is its current ranking."""
    views = traffic.page_view_rows(read_log_stream(spark, BEHAVIOR_LOG, source))

    def publish(counted: DataFrame, batch_id: int) -> None:
        ranked = top_counts(counted, ["window_end"], "views", "item_id", n)
        out = ranked.select(
            "window_start", "window_end", "rank", "item_id", "views", F.lit(batch_id).cast("long").alias("version"),
            F.to_date("window_end").alias("day"),
        )
        runner.write_batch(out, f"{out_dir}/leaderboards", batch_id, partition_by=["day"])

    return steps.start(views, counts.changed_counts(["item_id"], HOUR, 300, "views"), publish, checkpoint, lateness_s, trigger)
