"""Account takeovers and linked accounts, on made-up sign-ins."""

from pyspark.sql import functions as F

from shoplens.plans import logins

SCHEMA = "user_id long, ip string, event_type string, s long"


def sign_ins(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).select("user_id", "ip", "event_type", F.timestamp_seconds("s").alias("ts"))


def takeovers(spark, rows):
    events = sign_ins(spark, rows)
    found = logins.account_takeovers(events, logins.login_fail_bursts(events))
    at = [F.unix_seconds(c).alias(c) for c in ("success_ts", "first_fail_ts")]
    return sorted(map(tuple, found.select("user_id", at[0], "ip", "bursts", "fails", at[1]).collect()))


def test_takeover_needs_a_success_after_the_deadline(spark):
    rows = [(1, "a", "fail", 0), (1, "a", "fail", 1), (1, "a", "success", 3)]
    rows += [(2, "a", "fail", 0), (2, "a", "fail", 1), (2, "a", "success", 2)]
    rows += [(3, "a", "fail", 0), (3, "a", "fail", 1), (3, "a", "success", 601)]
    rows += [(4, "a", "fail", 0), (4, "a", "fail", 1), (4, "a", "success", 602)]
    rows += [(5, "a", "fail", 0), (5, "a", "fail", 1)]
    assert takeovers(spark, rows) == [(1, 3, "a", 1, 2, 0), (3, 601, "a", 1, 2, 0)]


def test_several_bursts_lead_to_one_success_over_the_hour(spark):
    start = 3500
    rows = [(1, "a", "fail", start + t) for t in (0, 1, 2, 50, 51, 97, 98)]
    rows += [(1, "b", "success", 3605), (1, None, "success", 3605), (1, "a", "success", 3605), (1, "a", "success", 3700)]
    assert takeovers(spark, rows + rows[-3:]) == [(1, 3605, None, 3, 7, start)]


def test_accounts_linked_by_a_long_chain_and_by_a_crowded_address(spark):
    chain = [(u, f"c{u // 2}", "success", 0) for u in range(100, 400)] + [(u, f"d{(u + 1) // 2}", "success", 0) for u in range(100, 400)]
    crowd = [(u, "shared", "success", u) for u in range(1000, 9000)]
    others = [(1, "x", "success", 5), (1, "x", "success", 5), (2, "y", "success", 5), (3, "x", "fail", 5), (4, None, "success", 5), (5, None, "success", 5)]
    got = {r.user_id: (r.group_id, r.accounts) for r in logins.linked_accounts(sign_ins(spark, chain + crowd + others)).collect()}
    want = {u: (100, 300) for u in range(100, 400)} | {u: (1000, 8000) for u in range(1000, 9000)} | {1: (1, 1), 2: (2, 1)}
    assert got == want


def test_no_sign_ins(spark):
    assert logins.linked_accounts(sign_ins(spark, [])).collect() == []
    assert takeovers(spark, []) == []
