"""Failed-login detection over the sign-in log (``user_id, ip, event_type, ts``).

Events of a key are taken in (time, failures first, tie column) order.

* **Pairs**: two neighbouring events that are both failures, less than the
  horizon (2 s) apart.  Matches overlap: three quick failures give two pairs.
* **Bursts**: a failure with no open burst opens one at ``t0`` with deadline
  ``t0 + horizon``; failures up to the deadline join it without moving it;
  any other event up to the deadline cancels it; when time passes the
  deadline (or input ends) a burst of at least two failures is reported.

Bursts are anchored and never overlap, so where one starts depends on those
before it.  A user's events are counted per moment and cut into hour chunks,
which are walked with higher-order functions, all at once: a chunk whose events
reach up to its end first says which burst is open there for each way of
entering it, and following these summaries tells every chunk how it is entered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import floor_div, micros, to_micros, utc_day
from ..operators.components import components
from ..operators.sequence import carry_forward_max, with_recent
from ..operators.windows import tumbling_agg
from ..sources.sinks import saved

FAIL = "fail"
SUCCESS = "success"
HORIZON_S = 2
HOUR = 3600
PAIR_TEXT = "login fail"
BURST_TEXT = "login fail in {horizon}s for {n} times"


def _failures_first() -> F.Column:
    return F.when(F.col("event_type") == FAIL, 0).otherwise(1)


def _order(tie: str) -> list:
    return [F.asc("ts"), _failures_first().asc(), F.asc_nulls_first(tie)]


def _fmt_seconds(horizon_s: float) -> str:
    return str(int(horizon_s)) if float(horizon_s).is_integer() else str(horizon_s)


def login_fail_pairs(events: DataFrame, horizon_s: float = HORIZON_S) -> DataFrame:
    """Neighbouring failures of one user less than ``horizon_s`` apart:
    user_id, first_fail_ts, last_fail_ts, msg."""
    prev = with_recent(events, ["user_id"], _order("ip"), ["event_type", "ts"], horizon_s)
    gap = micros("ts") - micros("prev_ts")
    hits = prev.where(
        (F.col("event_type") == FAIL) & (F.col("prev_event_type") == FAIL) & (gap < to_micros(horizon_s))
    )
    return hits.select(
        "user_id",
        F.col("prev_ts").alias("first_fail_ts"),
        F.col("ts").alias("last_fail_ts"),
        F.lit(PAIR_TEXT).alias("msg"),
    )


def login_fail_pairs_by_ip(events: DataFrame, horizon_s: float = HORIZON_S) -> DataFrame:
    """Neighbouring failures from one client address, whatever the accounts:
    ip, first_fail_ts, last_fail_ts, first_user_id, second_user_id, msg."""
    with_ip = events.where(F.col("ip").isNotNull())
    prev = with_recent(with_ip, ["ip"], _order("user_id"), ["event_type", "ts", "user_id"], horizon_s)
    gap = micros("ts") - micros("prev_ts")
    hits = prev.where(
        (F.col("event_type") == FAIL) & (F.col("prev_event_type") == FAIL) & (gap < to_micros(horizon_s))
    )
    return hits.select(
        "ip",
        F.col("prev_ts").alias("first_fail_ts"),
        F.col("ts").alias("last_fail_ts"),
        F.col("prev_user_id").alias("first_user_id"),
        F.col("user_id").alias("second_user_id"),
        F.lit(PAIR_TEXT).alias("msg"),
    )


CHUNK_S = 3600
PART_TYPE = "array<struct<anchor:bigint,fails:bigint,last:bigint,cancelled:boolean>>"


def _last_anchor(moments: Column, opened: Column, horizon_us: int) -> Column:
    """The burst that is open after ``moments`` if one opens at ``opened``; NULL if it was cancelled."""

    def step(anchor: Column, x: Column) -> Column:
        opens = (x["fails"] > 0) & F.coalesce(x["us"] > anchor + F.lit(horizon_us), F.lit(True))
        now = F.when(opens, x["us"]).otherwise(anchor)
        return F.when(x["other"] & (x["us"] <= now + F.lit(horizon_us)), F.lit(None).cast("long")).otherwise(now)

    return F.aggregate(F.filter(moments, lambda x: x["us"] >= opened), opened, step)


def _parts_of_bursts(moments: Column, anchor: Column, horizon_us: int) -> Column:
    """The bursts of a chunk as far as they lie in it; the one at ``anchor`` may reach into it."""

    def part(anchor: Column, fails: Column, last: Column, cancelled: Column) -> Column:
        return F.struct(anchor.alias("anchor"), fails.alias("fails"), last.alias("last"), cancelled.alias("cancelled"))

    def step(acc: Column, x: Column) -> Column:
        now = acc["now"]
        within = ~now["cancelled"] & F.coalesce(x["us"] <= now["anchor"] + F.lit(horizon_us), F.lit(False))
        last = F.when(x["fails"] > 0, x["us"]).otherwise(now["last"])
        joined = part(now["anchor"], now["fails"] + x["fails"], last, now["cancelled"] | x["other"])
        opens = ~within & (x["fails"] > 0)
        following = F.when(within, joined).when(opens, part(x["us"], x["fails"], x["us"], x["other"])).otherwise(now)
        return F.struct(following.alias("now"), F.when(opens, F.array_append(acc["done"], now)).otherwise(acc["done"]).alias("done"))

    before = part(anchor, F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(False))
    start = F.struct(before.alias("now"), F.array().cast(PART_TYPE).alias("done"))
    return F.aggregate(moments, start, step, lambda acc: F.array_append(acc["done"], acc["now"]))


def _chunks_of_moments(events: DataFrame, chunk_us: int) -> DataFrame:
    """``(user_id, chunk, moments)``: per distinct time its failures, and whether another event follows them."""
    is_fail = F.coalesce(F.col("event_type") == FAIL, F.lit(False))
    moments = events.groupBy("user_id", micros("ts").alias("us")).agg(
        F.count_if(is_fail).alias("fails"), F.bool_or(~is_fail).alias("other")
    )
    return moments.groupBy("user_id", floor_div(F.col("us"), chunk_us).alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("us", "fails", "other"))).alias("moments")
    )


def _open_bursts(chunks: DataFrame, horizon_us: int, chunk_us: int) -> DataFrame:
    """``(user_id, chunk, anchor)``: the burst open when a user enters a chunk from a busy one before it.

    The first burst that opens in a chunk does so within the horizon of the
    chunk's start, or at the first failure after that.  Each chunk says where
    every such opening leads, so chunks are walked side by side, and only
    these short summaries are followed in order.
    """
    start = F.col("chunk") * chunk_us
    going_on = chunks.where(F.element_at("moments", -1)["us"] >= start + chunk_us - horizon_us)
    times = F.transform(F.filter("moments", lambda x: x["fails"] > 0), lambda x: x["us"])
    early = F.filter(times, lambda us: us < start + horizon_us)
    openings = F.slice(times, 1, F.size(early) + 1)
    leads = F.transform(openings, lambda us: F.struct(us.alias("us"), _last_anchor(F.col("moments"), us, horizon_us).alias("anchor")))
    other = F.get(F.filter("moments", lambda x: x["other"]), F.lit(0))["us"]
    summaries = going_on.select("user_id", F.struct("chunk", leads.alias("leads"), other.alias("other")).alias("summary"))

    def follow(acc: Column, x: Column) -> Column:
        before = F.element_at(acc, -1)
        anchor = F.when(before["chunk"] == x["chunk"], before["anchor"])
        cancelled = F.coalesce(x["other"] <= anchor + F.lit(horizon_us), F.lit(False))
        over = F.when(cancelled, x["other"]).otherwise(anchor + F.lit(horizon_us))
        reached = F.filter(x["leads"], lambda lead: F.coalesce(lead["us"] > over, F.lit(True)))
        after = F.when(F.size(reached) > 0, F.get(reached, F.lit(0))["anchor"]).when(~cancelled, anchor)
        return F.array_append(acc, F.struct((x["chunk"] + 1).alias("chunk"), after.alias("anchor")))

    nothing = F.array(F.struct(F.lit(None).cast("long").alias("chunk"), F.lit(None).cast("long").alias("anchor")))
    followed = F.aggregate(F.sort_array(F.collect_list("summary")), nothing, follow)
    by_user = summaries.groupBy("user_id").agg(followed.alias("open"))
    return by_user.select("user_id", F.inline("open")).where("anchor IS NOT NULL")


def openings(
    events: DataFrame, horizon_s: float = HORIZON_S, chunk_s: float = CHUNK_S, singles_from: int | None = None
) -> DataFrame:
    """Every burst that a failure opens: user_id, anchor and last (microseconds),
    fails, cancelled.  Bursts of a single failure may be missing, except those
    opened at ``singles_from`` or later.

    A user's events are counted per moment first, so a chunk holds at most
    one entry per distinct time in ``chunk_s``, however fast the attack.  All
    chunks are walked side by side, in the same few Spark jobs however long
    the attack."""
    horizon = to_micros(horizon_s)
    chunk = max(to_micros(chunk_s), horizon)  # a burst then never skips a chunk
    chunks = saved(_chunks_of_moments(events, chunk))  # read twice below
    entered = chunks.join(_open_bursts(chunks, horizon, chunk), ["user_id", "chunk"], "left")
    parts = entered.select("user_id", "chunk", F.inline(_parts_of_bursts(F.col("moments"), F.col("anchor"), horizon)))
    # single failures are dropped early unless their burst may reach into another chunk
    inside = floor_div(F.col("anchor"), chunk).eqNullSafe(floor_div(F.col("anchor") + horizon, chunk))
    wanted = (F.col("fails") > 1) | ~inside
    if singles_from is not None:
        wanted |= F.col("anchor") >= singles_from
    return parts.where(F.col("anchor").isNotNull() & wanted).groupBy("user_id", "anchor").agg(
        F.sum("fails").alias("fails"), F.max("last").alias("last"), F.bool_or("cancelled").alias("cancelled")
    )


def login_fail_bursts(events: DataFrame, horizon_s: float = HORIZON_S, chunk_s: float = CHUNK_S) -> DataFrame:
    """Anchored bursts of at least two failures within ``horizon_s`` of the
    first, with no other event between: user_id, first_fail_ts,
    last_fail_ts, fails, msg."""
    return reported(openings(events, horizon_s, chunk_s), horizon_s)


def reported(bursts: DataFrame, horizon_s: float = HORIZON_S) -> DataFrame:
    """Those ``openings`` that are worth a warning."""
    prefix, suffix = BURST_TEXT.split("{n}")
    return bursts.where("fails > 1 AND NOT cancelled").select(
        "user_id",
        F.timestamp_micros("anchor").alias("first_fail_ts"),
        F.timestamp_micros("last").alias("last_fail_ts"),
        "fails",
        F.concat(
            F.lit(prefix.format(horizon=_fmt_seconds(horizon_s))), F.col("fails").cast("string"), F.lit(suffix)
        ).alias("msg"),
    )


def login_bursts_daily(bursts: DataFrame) -> DataFrame:
    """Bursts and their failures per user and UTC day of the burst's first failure."""
    return bursts.groupBy("user_id", utc_day("first_fail_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("bursts"),
        F.sum("fails").alias("fails"),
        F.min("first_fail_ts").alias("first_burst_ts"),
        F.max("first_fail_ts").alias("last_burst_ts"),
    )


def login_outcomes_hourly(events: DataFrame, size_s: float = HOUR) -> DataFrame:
    """Failures and successes per tumbling window, with failing accounts and addresses."""
    is_fail = F.col("event_type") == FAIL
    return tumbling_agg(
        events,
        [],
        {
            "fails": F.count_if(is_fail),
            "successes": F.count_if(F.col("event_type") == SUCCESS),
            "failing_users": F.count_distinct(F.when(is_fail, F.col("user_id"))),
            "failing_ips": F.count_distinct(F.when(is_fail, F.col("ip"))),
        },
        size_s,
    )


def login_burst_sources(events: DataFrame, bursts: DataFrame) -> DataFrame:
    """Per burst, the client addresses its failures came from: user_id,
    first_fail_ts, last_fail_ts, fails, ips (distinct non-NULL addresses among
    the user's failures from the first to the last failure of the burst).

    A burst spans at most the horizon, so each burst is expanded to its few
    seconds and joined to the failures on (user, second); no join group is
    larger than one user's failures in one second."""
    spans = bursts.select(
        "user_id", "first_fail_ts", "last_fail_ts", "fails",
        F.explode(F.sequence(F.unix_seconds("first_fail_ts"), F.unix_seconds("last_fail_ts"))).alias("_sec"),
    )
    fails = events.where(F.col("event_type") == FAIL).select(
        F.col("user_id").alias("_u"), F.unix_seconds("ts").alias("_s"), F.col("ts").alias("_ts"), "ip"
    )
    joined = spans.join(
        fails,
        (spans["user_id"] == fails["_u"]) & (spans["_sec"] == fails["_s"])
        & (fails["_ts"] >= spans["first_fail_ts"]) & (fails["_ts"] <= spans["last_fail_ts"]),
        "left",
    )
    return joined.groupBy("user_id", "first_fail_ts", "last_fail_ts", "fails").agg(F.count_distinct("ip").alias("ips"))


def account_takeovers(events: DataFrame, bursts: DataFrame, horizon_s: float = HORIZON_S, within_s: float = 600) -> DataFrame:
    """Successful logins that bursts of failures lead to: the user's first one
    after a burst's deadline, at most ``within_s`` after its last failure.

    Time runs backwards here, so "the next success" is the latest one carried
    forward.  Like all sequences of a user it is cut by hour, so an account
    under constant attack is spread over many tasks.
    """

    def backwards(us: Column) -> Column:
        return F.timestamp_micros(-us)

    ip = F.when(F.count("ip") == F.count("*"), F.min("ip")).alias("ip")  # the first of an instant; none comes before any
    successes = events.where(F.col("event_type") == SUCCESS).groupBy("user_id", "ts").agg(ip)
    success = F.struct(backwards(micros()).alias("back"), F.col("ts").alias("success_ts"), "ip")
    marked = successes.select("user_id", backwards(micros()).alias("ts"), success.alias("success"))
    deadline = micros("first_fail_ts") + to_micros(horizon_s)
    burst = F.struct("first_fail_ts", "last_fail_ts", "fails").alias("burst")
    both = marked.unionByName(bursts.select("user_id", backwards(deadline).alias("ts"), burst), allowMissingColumns=True)
    order = [F.asc("ts"), F.desc_nulls_last("burst")]  # a success at the deadline is not after it
    followed = carry_forward_max(both, ["user_id"], order, "success", "next").where("burst IS NOT NULL")
    gap = micros("next.success_ts") - micros("burst.last_fail_ts")
    return followed.where(gap <= to_micros(within_s)).groupBy("user_id", "next.success_ts", "next.ip").agg(
        F.count("*").alias("bursts"),
        F.sum("burst.fails").alias("fails"),
        F.min("burst.first_fail_ts").alias("first_fail_ts"),
    ).select("user_id", "success_ts", "ip", "bursts", "fails", "first_fail_ts")


def linked_accounts(events: DataFrame) -> DataFrame:
    """Per account with a successful login from a known address: its group of
    accounts that share addresses, directly or through others, and the group's size.

    Each account of an address is linked to the lowest one only, so an address
    with very many accounts gives as many links, never all their pairs.
    """
    used = events.where((F.col("event_type") == SUCCESS) & F.col("ip").isNotNull()).select("user_id", "ip").distinct()
    used = saved(used)
    lowest = used.groupBy("ip").agg(F.min("user_id").alias("lowest"))
    roots = components(used.join(lowest, "ip").select("user_id", "lowest"))
    grouped = saved(
        used.select("user_id").distinct()
        .join(roots.select(F.col("node").alias("user_id"), "root"), "user_id", "left")
        .select("user_id", F.coalesce("root", "user_id").alias("group_id"))
    )
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("accounts")), "group_id").select(
        "user_id", "group_id", "accounts"
    )
