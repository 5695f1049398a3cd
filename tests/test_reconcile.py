"""One-to-one reconciliation against a direct walk of the rule, and the band
join against its laws."""

import random
from collections import Counter, defaultdict, deque

from pyspark.sql import functions as F

from shoplens.plans import reconcile
from shoplens.sources.logs import ORDER_LOG, RECEIPT_LOG, read_order_log, read_receipt_log, table_path, typed

from data_folders import data_dir


def walk(pays, recs, before=3, after=5):
    """Direct greedy walk per tx_id; pays: (order_id, tx, s); recs: (tx, channel, s)."""
    by_tx = defaultdict(list)
    for o, tx, s in pays:
        by_tx[tx].append((s, 0, o, None))
    for tx, ch, s in recs:
        by_tx[tx].append((s, 1, None, ch))
    out = []
    for tx, rows in by_tx.items():
        rows.sort(key=lambda r: (r[0], r[1], r[2] if r[2] is not None else -1, (r[3] is not None, r[3] or "")))
        waiting = {0: deque(), 1: deque()}
        for s, kind, o, ch in rows:
            reach = s - (before if kind == 0 else after)
            other = waiting[1 - kind]
            match = next((x for x in other if x[0] >= reach), None)
            if match is not None:
                other.remove(match)
                if kind == 0:
                    out.append(("matched", tx, o, s, match[0], match[3]))
                else:
                    out.append(("matched", tx, match[2], match[0], s, ch))
            else:
                waiting[kind].append((s, kind, o, ch))
        out += [("unmatched_pay", tx, x[2], x[0], None, None) for x in waiting[0]]
        out += [("unmatched_receipt", tx, None, None, x[0], x[3]) for x in waiting[1]]
    return Counter(out)


def spark_rows(df):
    return Counter(
        (r.outcome, r.tx_id, r.order_id,
         None if r.pay_ts is None else int(r.pay_ts.timestamp()),
         None if r.receipt_ts is None else int(r.receipt_ts.timestamp()), r.pay_channel)
        for r in df.collect()
    )


def test_one_to_one_matches_the_walk_with_repeated_ids(spark):
    rnd = random.Random(7)
    base = 1_748_736_000
    # made-up payments and receipts: few ids, many repeats, close times
    pays = [(rnd.randrange(100), f"t{rnd.randrange(6)}", base + rnd.randrange(60)) for _ in range(120)]
    recs = [(f"t{rnd.randrange(6)}", rnd.choice(["walletpay", None]), base + rnd.randrange(60)) for _ in range(120)]
    o = typed(ORDER_LOG, spark.createDataFrame([(a, "pay", b, c) for a, b, c in pays], ORDER_LOG.schema))
    r = typed(RECEIPT_LOG, spark.createDataFrame(recs, RECEIPT_LOG.schema))
    assert spark_rows(reconcile.reconcile_one_to_one(o, r)) == walk(pays, recs)


def test_one_to_one_on_the_tables(spark):
    d = data_dir("sf0.001")
    o = read_order_log(spark, table_path(d, ORDER_LOG))
    r = read_receipt_log(spark, table_path(d, RECEIPT_LOG))
    pays = [(x.order_id, x.tx_id, int(x.ts.timestamp())) for x in o.where(F.col("tx_id").isNotNull()).collect()]
    recs = [(x.tx_id, x.pay_channel, int(x.ts.timestamp())) for x in r.collect()]
    got = spark_rows(reconcile.reconcile_one_to_one(o, r))
    assert got == walk(pays, recs)
    # every payment and receipt appears exactly once
    assert sum(v for k, v in got.items() if k[0] != "unmatched_receipt") == len(pays)
    assert sum(v for k, v in got.items() if k[0] != "unmatched_pay") == len(recs)


def test_band_join_uses_every_row(spark):
    d = data_dir("sf0.001")
    o = read_order_log(spark, table_path(d, ORDER_LOG))
    r = read_receipt_log(spark, table_path(d, RECEIPT_LOG))
    result = reconcile.order_receipt_match(o, r)
    pays = o.where(F.col("tx_id").isNotNull()).count()
    seen_pays = result.where("outcome != 'unmatched_receipt'").select("tx_id", "pay_ts", "order_id").distinct().count()
    assert seen_pays == o.where(F.col("tx_id").isNotNull()).select("tx_id", "ts", "order_id").distinct().count()
    assert pays > 0
