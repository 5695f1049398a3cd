"""Streaming jobs on small made-up logs fed as two files, with a restart
from the checkpoint between them, against the batch results."""

import os
from collections import Counter

from shoplens.plans import logins, orders
from shoplens.sources.logs import LOGIN_LOG, ORDER_LOG, typed
from shoplens.streaming import jobs
from shoplens.streaming.runner import run

T0 = 1_748_736_000
FAR = 4_102_444_800  # a far-future row closes every window and deadline


def feed_and_run(spark, spec, chunks, start, scratch):
    source, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    for rows in chunks:
        spark.createDataFrame(rows, spec.schema).coalesce(1).write.mode("append").parquet(source)
        run(start(spark, source, out, ck))
    return spark.read.parquet(out)


def test_login_bursts_stream_equals_batch(spark, scratch_dir):
    # made-up sign-in attempts of two users, split over two files
    first = [(1, "10.0.0.1", "fail", T0 + s) for s in (0, 1, 2)] + [(2, "10.0.0.2", "fail", T0 + 5)]
    second = [(2, "10.0.0.2", "fail", T0 + 6), (1, "10.0.0.1", "fail", T0 + 30), (1, "10.0.0.1", "success", T0 + 31)]
    chunks = [first, second, [(-1, None, "success", FAR)]]
    got = feed_and_run(spark, LOGIN_LOG, chunks, jobs.start_login_fail_bursts, scratch_dir)
    batch = logins.login_fail_bursts(typed(LOGIN_LOG, spark.createDataFrame(first + second, LOGIN_LOG.schema)))
    cols = ["user_id", "first_fail_ts", "last_fail_ts", "fails", "msg"]
    assert Counter(tuple(r[c] for c in cols) for r in got.where("user_id != -1").collect()) == Counter(
        tuple(r[c] for c in cols) for r in batch.collect()
    )


def test_order_status_stream_equals_batch(spark, scratch_dir):
    # made-up orders: paid, paid late, never paid, paid without creation
    first = [(1, "create", "", T0), (2, "create", "", T0 + 10), (3, "create", "", T0 + 20)]
    second = [(1, "pay", "a1", T0 + 100), (2, "pay", "b2", T0 + 911), (4, "pay", "d4", T0 + 50)]
    chunks = [first, second, [(-1, "pay", "~end~", FAR)]]
    got = feed_and_run(spark, ORDER_LOG, chunks, jobs.start_order_pay_status, scratch_dir)
    batch = orders.order_pay_status(typed(ORDER_LOG, spark.createDataFrame(first + second, ORDER_LOG.schema)))
    def key(r):
        return (r.order_id, r.msg, r.output)

    assert Counter(map(key, got.where("order_id != -1").collect())) == Counter(map(key, batch.collect()))


def test_failure_exactly_at_the_tolerance_is_used(spark, scratch_dir):
    # made-up attempts: the second failure arrives in the next file, 3 s behind the newest row
    chunks = [
        [(1, "10.0.0.1", "fail", T0), (2, "10.0.0.2", "success", T0 + 4)],
        [(1, "10.0.0.1", "fail", T0 + 1)],
        [(-1, None, "success", FAR)],
    ]
    got = feed_and_run(spark, LOGIN_LOG, chunks, jobs.start_login_fail_pairs, scratch_dir)
    assert got.where("user_id = 1").count() == 1


def test_payment_repeated_hours_later_adds_nothing(spark, scratch_dir):
    # made-up order: created, paid, and the payment sent again two hours later
    chunks = [
        [(1, "create", "", T0), (1, "pay", "a1", T0 + 10)],
        [(2, "create", "", T0 + 7200)],
        [(1, "pay", "a1", T0 + 7210)],
        [(-1, "pay", "~end~", FAR)],
    ]
    got = feed_and_run(spark, ORDER_LOG, chunks, jobs.start_order_pay_status, scratch_dir)
    assert got.where("order_id = 1").count() == 1


def test_hot_items_accept_views_up_to_a_minute_late(spark, scratch_dir):
    from shoplens.sources.logs import BEHAVIOR_LOG

    # made-up views: item 7 viewed in the window ending at T0 + 3600; the
    # stream then moves on, and two late views of item 9 for that window arrive
    early = [(1, 7, 1, "pv", T0 + 3500), (2, 7, 1, "pv", T0 + 3510)]
    move_on = [(3, 8, 1, "pv", T0 + 3600 + 30)]
    late_ok = [(4, 9, 1, "pv", T0 + 3599)]  # 30 s after the window's end
    move_more = [(5, 8, 1, "pv", T0 + 3600 + 90)]
    too_late = [(6, 9, 1, "pv", T0 + 3598), (7, 9, 1, "pv", T0 + 3597)]  # 90 s after
    far = [(-1, -1, -1, "pv", FAR)]
    got = feed_and_run(
        spark, BEHAVIOR_LOG, [early, move_on, late_ok, move_more, too_late, far], jobs.start_hot_items, scratch_dir
    )
    window = got.where(f"window_end = timestamp_seconds({T0 + 3600})").orderBy("rank").collect()
    assert [(r.item_id, r.views) for r in window] == [(7, 2), (9, 1)]


def test_order_statuses_written_before_settle_what_repeated_events_mean(spark, scratch_dir):
    # made-up orders, each with an event repeated after its status was written
    chunks = [
        [(1, "create", "", T0), (2, "pay", "b", T0), (3, "create", "", T0 + 1), (3, "pay", "c", T0 + 2)],
        [(9, "create", "", T0 + 2000)],
        [(1, "create", "", T0 + 3000), (2, "pay", "b", T0 + 3001), (3, "create", "", T0 + 3002)],
        [(1, "pay", "a", T0 + 3100), (2, "create", "", T0 + 3101), (9, "pay", "i", T0 + 3102)],
        [(-1, "pay", "~end~", FAR)],
    ]
    got = feed_and_run(spark, ORDER_LOG, chunks, jobs.start_order_pay_status, scratch_dir)
    batch = orders.order_pay_status(typed(ORDER_LOG, spark.createDataFrame(sum(chunks[:-1], []), ORDER_LOG.schema)))
    found = Counter(map(tuple, got.where("order_id != -1").select("order_id", "msg", "output").collect()))
    assert found == Counter(map(tuple, batch.collect())) and len(found) == 7
    # one folder for each micro-batch, and no record of an order beside them
    assert os.listdir(os.path.join(scratch_dir, "ck", "kept")) and not os.path.exists(os.path.join(scratch_dir, "ck", "state"))
