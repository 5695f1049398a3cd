"""Boundary cases on small hand-built logs (all rows made up for the tests)."""

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shoplens.functions.bitmap import bitmap_offset
from shoplens.plans import logins, marketing, orders, reconcile, traffic
from shoplens.sources.logs import AD_CLICK_LOG, BEHAVIOR_LOG, LOGIN_LOG, MARKETING_LOG, ORDER_LOG, RECEIPT_LOG, typed

T0 = 1_748_736_000  # 2025-06-01 00:00:00 UTC, an hour and day boundary


def ts(s):
    return datetime.fromtimestamp(T0 + s, tz=timezone.utc).replace(tzinfo=None)


def log(spark, spec, rows):
    df = typed(spec, spark.createDataFrame(rows, spec.schema))
    if spec is ORDER_LOG:
        df = df.withColumn("tx_id", F.when(F.col("tx_id") != "", F.col("tx_id")))
    return df


def views(spark, rows):
    """rows: (user_id, item_id, second)"""
    return log(spark, BEHAVIOR_LOG, [(u, i, 1, "pv", T0 + s) for u, i, s in rows])


def py_offset(uid, bits=1 << 30):
    h = 0
    for ch in str(uid):
        h = (h * 61 + ord(ch)) & 0xFFFFFFFF
    return h & (bits - 1)


def test_empty_transaction_id_becomes_null_and_is_not_a_payment(spark):
    df = log(spark, ORDER_LOG, [(1, "create", "", T0 + 5), (1, "pay", "tx1", T0 + 6)])
    assert [r.tx_id for r in df.orderBy("ts").collect()] == [None, "tx1"]
    assert orders.payment_events(df).count() == 1


def test_page_views_split_at_the_hour(spark):
    out = traffic.page_views(views(spark, [(1, 1, 0), (1, 1, 3599), (1, 1, 3600)])).orderBy("window_start").collect()
    assert [r.views for r in out] == [2, 1]


def test_one_view_lies_in_twelve_windows(spark):
    out = traffic.item_view_counts(views(spark, [(1, 7, 0)])).orderBy("window_end").collect()
    assert [(r.window_end - ts(0)).total_seconds() for r in out] == [300 * k for k in range(1, 13)]


def test_unique_visitors_ignore_repeat_visits(spark):
    assert traffic.unique_visitors(views(spark, [(1, 1, 0), (1, 2, 5), (2, 1, 9)])).first().visitors == 2


@pytest.mark.parametrize("uid", [1, 42, 543462, 1234567890, 9007199254740993, 0, 7, -15, -9223372036854775808])
def test_bitmap_offset_matches_the_text_fold(spark, uid):
    got = spark.range(1).select(bitmap_offset(F.lit(uid).cast("long")).alias("o")).first().o
    assert got == py_offset(uid)


def test_known_offsets(spark):
    assert [py_offset(u) for u in (1, 42, 543462, 1234567890)] == [49, 3222, 398203944, 284360217]


def test_small_bitmap_collides(spark):
    v = views(spark, [(1, 1, 0), (9, 1, 1)])
    assert traffic.bitmap_visitors(v, bits=8).first().visitors == 1
    assert traffic.unique_visitors(v).first().visitors == 2


def test_running_visitors_count_first_sightings(spark):
    out = traffic.bitmap_running_visitors(views(spark, [(1, 1, 0), (1, 1, 1), (2, 1, 2)])).orderBy("ts").collect()
    assert [r.visitors for r in out] == [1, 1, 2]


def test_running_visitors_across_sub_windows(spark):
    rows = [(u, 1, s) for u, s in [(1, 10), (2, 70), (1, 130), (3, 3500), (2, 3599)]]
    out = traffic.bitmap_running_visitors(views(spark, rows)).orderBy("ts").collect()
    assert [r.visitors for r in out] == [1, 2, 2, 3, 3]


def test_running_visitors_equal_a_direct_count(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(1, 40), i, rng.choice([rng.randrange(7200), 3599, 3600])) for i in range(300)]
    expected, seen = [], {}
    for user, item, s in sorted(rows, key=lambda r: (r[2], r[0])):
        offsets = seen.setdefault(s // 3600, set())
        offsets.add(py_offset(user))
        expected.append((ts(s), user, item, len(offsets)))
    for sub_window_s in (60, 420, 3600):
        out = traffic.bitmap_running_visitors(views(spark, rows), sub_window_s=sub_window_s)
        got = [(r.ts, r.user_id, r.item_id, r.visitors) for r in out.collect()]
        assert sorted(got) == sorted(expected)


def test_hidden_visitors_share_an_offset(spark):
    users = range(1, 60)
    got = traffic.visitor_count_gap(views(spark, [(u, 1, u % 3) for u in users] * 2), bits=16).first()
    offsets = len({py_offset(u, 16) for u in users})
    assert (got.exact_visitors, got.bitmap_visitors, got.hidden) == (59, offsets, 59 - offsets)


def test_sessions_equal_a_direct_walk(spark):
    rng = random.Random(5)
    rows = [(1, 1, 0), (1, 1, 1800), (1, 2, 3601), (2, 1, 1799), (2, 1, 1799), (2, 2, 3599), (2, 3, 5399)]
    rows += [(rng.randrange(3, 9), rng.randrange(5), rng.randrange(0, 90_000, 100)) for _ in range(300)]
    sessions = []
    for user, item, s in sorted(rows, key=lambda r: (r[0], r[2])):
        if not sessions or sessions[-1][0] != user or s - sessions[-1][2] > 1800:
            sessions.append([user, s, s, []])
        sessions[-1][2] = s
        sessions[-1][3].append(item)
    got = traffic.user_sessions(views(spark, rows)).collect()
    assert sorted((r.user_id, r.session_start, r.session_end, r.events, r.views, r.purchases, r["items"]) for r in got) == [
        (user, ts(first), ts(last), len(items), len(items), 0, len(set(items))) for user, first, last, items in sessions
    ]


def test_only_uninstalls_give_nothing(spark):
    ev = log(spark, MARKETING_LOG, [("d1", "UNINSTALL", "chirp", (T0 + 1) * 1000)])
    assert marketing.marketing_by_channel(ev).count() == 0
    assert marketing.marketing_total(ev).count() == 0


def test_top_items_break_ties_by_item(spark):
    rows = [(1, 7, 1), (2, 7, 2), (1, 5, 3), (2, 5, 4), (1, 9, 5), (1, 3, 6)]
    out = traffic.hot_items_ranked(views(spark, rows)).where("window_end = '2025-06-01 00:05:00'").orderBy("rank")
    assert [r.item_id for r in out.collect()] == [5, 7, 3]


def clicks(spark, rows):
    """rows: (user, ad, second)"""
    return log(spark, AD_CLICK_LOG, [(u, a, "velmora", None, T0 + s) for u, a, s in rows])


def logins_of(spark, rows):
    """rows: (user, type, second)"""
    return log(spark, LOGIN_LOG, [(u, "10.0.0.1", t, T0 + s) for u, t, s in rows])


def bursts(spark, rows):
    return sorted(
        ((r.first_fail_ts - ts(0)).total_seconds(), (r.last_fail_ts - ts(0)).total_seconds(), r.fails)
        for r in logins.login_fail_bursts(logins_of(spark, rows)).collect()
    )


def test_bursts(spark):
    f, s = "fail", "success"
    assert bursts(spark, [(1, f, 0), (1, f, 1), (1, f, 2)]) == [(0, 2, 3)]
    assert bursts(spark, [(1, f, 0), (1, f, 1), (1, s, 2)]) == []
    assert bursts(spark, [(1, f, 0), (1, f, 2), (1, f, 3), (1, f, 4)]) == [(0, 2, 2), (3, 4, 2)]
    assert bursts(spark, [(1, f, 0), (1, s, 1), (1, f, 10), (1, f, 11)]) == [(10, 11, 2)]
    # across an hour boundary (separate time buckets)
    assert bursts(spark, [(1, f, 3599), (1, f, 3600), (1, f, 3601)]) == [(3599, 3601, 3)]


def test_burst_message(spark):
    rows = [(1, "fail", 0), (1, "fail", 1)]
    assert logins.login_fail_bursts(logins_of(spark, rows)).first().msg == "login fail in 2s for 2 times"


def pairs(spark, rows):
    return sorted(
        ((r.first_fail_ts - ts(0)).total_seconds(), (r.last_fail_ts - ts(0)).total_seconds())
        for r in logins.login_fail_pairs(logins_of(spark, rows)).collect()
    )


def test_pairs(spark):
    f, s = "fail", "success"
    assert pairs(spark, [(1, f, 0), (1, f, 1), (1, f, 2)]) == [(0, 1), (1, 2)]
    assert pairs(spark, [(1, f, 0), (1, f, 2)]) == []
    assert pairs(spark, [(1, f, 0), (1, s, 0), (1, f, 1)]) == []
    assert pairs(spark, [(1, f, 3599), (1, f, 3600)]) == [(3599, 3600)]
    assert pairs(spark, [(1, f, 5), (1, f, 5)]) == [(5, 5)]


def order_log(spark, rows):
    """rows: (order, type, second)"""
    return log(spark, ORDER_LOG, [(o, t, "tx" if t == "pay" else "", T0 + s) for o, t, s in rows])


def test_timeout_pattern(spark):
    def run(rows):
        return sorted((r.order_id, r.outcome) for r in orders.order_timeout_pattern(order_log(spark, rows)).collect())

    assert run([(1, "create", 0), (1, "pay", 899)]) == [(1, "paid")]
    assert run([(1, "create", 0), (1, "pay", 900)]) == [(1, "timeout")]
    assert run([(1, "pay", 5)]) == []
    assert run([(1, "create", 0), (1, "create", 10), (1, "pay", 905)]) == [(1, "paid"), (1, "timeout")]
    msg = orders.order_timeout_pattern(order_log(spark, [(1, "create", 0)])).first().msg
    assert msg == f"time out {(T0 + 900) * 1000}"


@pytest.mark.parametrize(
    "pay,msgs",
    [
        (-3, ["order pay success"]),
        (899, ["order pay success"]),
        (900, ["payed but already timeout"]),
        (903, ["payed but already timeout"]),
        (-4, ["order time out", "payed but not found create log"]),
        (904, ["order time out", "payed but not found create log"]),
    ],
)
def test_pay_status(spark, pay, msgs):
    got = orders.order_pay_status(order_log(spark, [(1, "create", 0), (1, "pay", pay)])).collect()
    assert sorted(r.msg for r in got) == sorted(msgs)


def test_pay_status_single_events(spark):
    assert [r.msg for r in orders.order_pay_status(order_log(spark, [(1, "create", 0)])).collect()] == ["order time out"]
    assert [r.msg for r in orders.order_pay_status(order_log(spark, [(1, "pay", 0)])).collect()] == [
        "payed but not found create log"
    ]


@pytest.mark.parametrize("receipt,matched", [(7, True), (15, True), (6, False), (16, False)])
def test_reconciliation_band(spark, receipt, matched):
    o = log(spark, ORDER_LOG, [(1, "pay", "tx", T0 + 10)])
    r = log(spark, RECEIPT_LOG, [("tx", "walletpay", T0 + receipt)])
    for result in (reconcile.order_receipt_match(o, r), reconcile.reconcile_one_to_one(o, r)):
        got = sorted(x.outcome for x in result.collect())
        assert got == (["matched"] if matched else ["unmatched_pay", "unmatched_receipt"])


def test_band_join_across_time_buckets(spark):
    o = log(spark, ORDER_LOG, [(1, "pay", "tx", T0 + 58)])
    r = log(spark, RECEIPT_LOG, [("tx", "walletpay", T0 + 62)])
    assert [x.outcome for x in reconcile.order_receipt_match(o, r, bucket_s=60).collect()] == ["matched"]


def test_bursts_do_not_depend_on_chunking(spark):
    # a made-up attack that never pauses: a failure every second for ten
    # minutes (five to ten chunks), with a success now and then and a second
    # user alongside
    rows = [(1, "success" if s % 97 == 50 else "fail", s) for s in range(600)]
    rows += [(2, "fail", s) for s in range(0, 600, 2)] + [(1, "fail", 300)]
    events = logins_of(spark, rows)
    whole = logins.login_fail_bursts(events, chunk_s=3600)
    cols = ["user_id", "first_fail_ts", "last_fail_ts", "fails"]
    want = sorted(tuple(r[c] for c in cols) for r in whole.collect())
    for chunk in (60, 130):
        got = sorted(tuple(r[c] for c in cols) for r in logins.login_fail_bursts(events, chunk_s=chunk).collect())
        assert got == want
    assert len(want) > 100
