"""Bursts of failed logins in long attacks against a direct walk of the rule."""

import random

import pytest

from shoplens.plans import logins
from shoplens.sources.logs import LOGIN_LOG, typed

BASE = 1_748_736_000


def walk(rows, horizon=2):
    """Direct walk per user; rows: (user, ip, event_type, s)."""
    found = []
    for user in {r[0] for r in rows}:
        burst = []
        for s, other in sorted((r[3], r[2] != "fail") for r in rows if r[0] == user):
            if burst and s > burst[0] + horizon:
                found.append((user, burst))
                burst = []
            burst = [] if other else [*burst, s]
        found.append((user, burst))
    return sorted((u, b[0], b[-1], len(b)) for u, b in found if len(b) > 1)


@pytest.mark.parametrize("chunk_s", [1, 5, 60, 3600])
def test_attacks_over_many_chunks(spark, chunk_s):
    rnd = random.Random(chunk_s)
    # made-up sign-ins: user 0 fails without a pause, the others now and then succeed or rest
    rows = [(0, "192.0.2.1", "fail", BASE + s) for s in range(400) if s % 7 not in (2, 5) for _ in range(rnd.randrange(1, 4))]
    for user in range(1, 6):
        kinds = ["fail"] * (4 * user) + ["success", None]
        rows += [(user, None, rnd.choice(kinds), BASE + rnd.randrange(400)) for _ in range(60 * user)]
    events = typed(LOGIN_LOG, spark.createDataFrame(rows, LOGIN_LOG.schema))
    got = [
        (r.user_id, int(r.first_fail_ts.timestamp()), int(r.last_fail_ts.timestamp()), r.fails)
        for r in logins.login_fail_bursts(events, chunk_s=chunk_s).collect()
    ]
    assert sorted(got) == walk(rows)


@pytest.mark.parametrize("chunk_s", [2, 7])
def test_successes_around_the_ends_of_chunks(spark, chunk_s):
    rnd = random.Random(chunk_s)
    # made-up sign-ins: short lives of many users, each with its own mix of failures and successes
    rows = [
        (user, None, "fail" if rnd.random() < user % 10 / 10 else "success", BASE + rnd.randrange(30))
        for user in range(300)
        for _ in range(rnd.randrange(2, 25))
    ]
    events = typed(LOGIN_LOG, spark.createDataFrame(rows, LOGIN_LOG.schema))
    bursts = logins.login_fail_bursts(events, chunk_s=chunk_s)
    got = [(r.user_id, int(r.first_fail_ts.timestamp()), int(r.last_fail_ts.timestamp()), r.fails) for r in bursts.collect()]
    assert sorted(got) == walk(rows)


def test_events_are_counted_per_moment_before_they_are_put_in_order(spark):
    # made-up sign-ins of one user, many in the same second
    rows = [(1, None, "fail", BASE + s // 50) for s in range(500)] + [(1, None, "success", BASE + 3)]
    chunks = logins._chunks_of_moments(typed(LOGIN_LOG, spark.createDataFrame(rows, LOGIN_LOG.schema)), 3_600_000_000)
    assert [(m.fails, m.other) for m in chunks.first().moments] == [(50, s == 3) for s in range(10)]
    plan = chunks._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
