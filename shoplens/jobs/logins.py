"""Sign-in jobs: each reads ``login_events`` from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import logins as plan
from ..sources.logs import LOGIN_LOG, from_folder, read_login_log as _read


def login_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_folder(_read, spark, data_dir, LOGIN_LOG)


def read_login_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sign-in log scan."""
    return login_log(spark, data_dir)


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two directly consecutive failures of a user within 2 seconds."""
    return plan.login_fail_pairs(login_log(spark, data_dir))


def login_fail_pairs_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two directly consecutive failures from one address within 2 seconds."""
    return plan.login_fail_pairs_by_ip(login_log(spark, data_dir))


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of two or more failures within 2 seconds of the first."""
    return plan.login_fail_bursts(login_log(spark, data_dir))


def login_bursts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-login bursts per account and UTC day."""
    return plan.login_bursts_daily(plan.login_fail_bursts(login_log(spark, data_dir)))


def login_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures and successes per UTC hour."""
    return plan.login_outcomes_hourly(login_log(spark, data_dir))


def login_burst_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client addresses behind each failed-login burst."""
    events = login_log(spark, data_dir)
    return plan.login_burst_sources(events, plan.login_fail_bursts(events))


def account_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins that soon follow a burst of failed ones."""
    events = login_log(spark, data_dir)
    return plan.account_takeovers(events, plan.login_fail_bursts(events))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that signed in from shared client addresses."""
    return plan.linked_accounts(login_log(spark, data_dir))


# Reference SQL (DuckDB) --------------------------------------------------

_TS = "make_timestamp({} * 1000000)"

READ_LOGIN_LOG_SQL = f"SELECT user_id, ip, event_type, {_TS.format('epoch_s')} AS ts FROM login_events"

LOGIN_FAIL_PAIRS_SQL = f"""
WITH ordered AS (
  SELECT user_id, event_type, epoch_s,
         lag(event_type) OVER w AS prev_type, lag(epoch_s) OVER w AS prev_s
  FROM login_events
  WINDOW w AS (PARTITION BY user_id
               ORDER BY epoch_s, CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END, ip NULLS FIRST))
SELECT user_id, {_TS.format('prev_s')} AS first_fail_ts, {_TS.format('epoch_s')} AS last_fail_ts, 'login fail' AS msg
FROM ordered WHERE event_type = 'fail' AND prev_type = 'fail' AND epoch_s - prev_s < 2"""

LOGIN_FAIL_PAIRS_BY_IP_SQL = f"""
WITH ordered AS (
  SELECT ip, user_id, event_type, epoch_s,
         lag(event_type) OVER w AS prev_type, lag(epoch_s) OVER w AS prev_s, lag(user_id) OVER w AS prev_user
  FROM login_events WHERE ip IS NOT NULL
  WINDOW w AS (PARTITION BY ip
               ORDER BY epoch_s, CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END, user_id))
SELECT ip, {_TS.format('prev_s')} AS first_fail_ts, {_TS.format('epoch_s')} AS last_fail_ts,
       prev_user AS first_user_id, user_id AS second_user_id, 'login fail' AS msg
FROM ordered WHERE event_type = 'fail' AND prev_type = 'fail' AND epoch_s - prev_s < 2"""

# Walk each user's events in order, one row per step, carrying the open burst.
_BURSTS = """
WITH RECURSIVE ev AS (
  SELECT user_id, epoch_s AS t, event_type = 'fail' AS f,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY epoch_s, CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END, ip NULLS FIRST) AS rn
  FROM login_events),
walk(user_id, rn, anchor, n, first_t, last_t, e_first, e_last, e_n) AS (
  SELECT user_id, rn, CASE WHEN f THEN t END, CASE WHEN f THEN 1 ELSE 0 END,
         CASE WHEN f THEN t END, CASE WHEN f THEN t END,
         CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
  FROM ev WHERE rn = 1
  UNION ALL
  SELECT e.user_id, e.rn,
         CASE WHEN e.f THEN (CASE WHEN w.anchor IS NOT NULL AND e.t <= w.anchor + 2 THEN w.anchor ELSE e.t END) END,
         CASE WHEN e.f THEN (CASE WHEN w.anchor IS NOT NULL AND e.t <= w.anchor + 2 THEN w.n + 1 ELSE 1 END) ELSE 0 END,
         CASE WHEN e.f THEN (CASE WHEN w.anchor IS NOT NULL AND e.t <= w.anchor + 2 THEN w.first_t ELSE e.t END) END,
         CASE WHEN e.f THEN e.t END,
         CASE WHEN w.anchor IS NOT NULL AND e.t > w.anchor + 2 AND w.n >= 2 THEN w.first_t END,
         CASE WHEN w.anchor IS NOT NULL AND e.t > w.anchor + 2 AND w.n >= 2 THEN w.last_t END,
         CASE WHEN w.anchor IS NOT NULL AND e.t > w.anchor + 2 AND w.n >= 2 THEN w.n END
  FROM walk w JOIN ev e ON e.user_id = w.user_id AND e.rn = w.rn + 1),
last_step AS (SELECT user_id, max(rn) AS rn FROM ev GROUP BY user_id),
bursts AS (
  SELECT user_id, e_first AS first_s, e_last AS last_s, e_n AS fails FROM walk WHERE e_n IS NOT NULL
  UNION ALL
  SELECT w.user_id, w.first_t, w.last_t, w.n FROM walk w JOIN last_step l USING (user_id, rn)
  WHERE w.anchor IS NOT NULL AND w.n >= 2)"""

LOGIN_FAIL_BURSTS_SQL = _BURSTS + f"""
SELECT user_id, {_TS.format('first_s')} AS first_fail_ts, {_TS.format('last_s')} AS last_fail_ts,
       CAST(fails AS BIGINT) AS fails, 'login fail in 2s for ' || fails || ' times' AS msg
FROM bursts"""

LOGIN_BURSTS_DAILY_SQL = _BURSTS + f"""
SELECT user_id, CAST({_TS.format('first_s')} AS DATE) AS day, count(*) AS bursts, sum(fails) AS fails,
       {_TS.format('min(first_s)')} AS first_burst_ts, {_TS.format('max(first_s)')} AS last_burst_ts
FROM bursts GROUP BY 1, 2"""

LOGIN_OUTCOMES_HOURLY_SQL = """
SELECT make_timestamp((epoch_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(*) FILTER (WHERE event_type = 'fail') AS fails,
       count(*) FILTER (WHERE event_type = 'success') AS successes,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'fail') AS failing_users,
       count(DISTINCT ip) FILTER (WHERE event_type = 'fail') AS failing_ips
FROM login_events GROUP BY ALL"""

LOGIN_BURST_SOURCES_SQL = _BURSTS + f"""
SELECT b.user_id, {_TS.format('b.first_s')} AS first_fail_ts, {_TS.format('b.last_s')} AS last_fail_ts,
       CAST(b.fails AS BIGINT) AS fails, count(DISTINCT l.ip) AS ips
FROM bursts b LEFT JOIN login_events l
  ON l.user_id = b.user_id AND l.event_type = 'fail' AND l.epoch_s BETWEEN b.first_s AND b.last_s
GROUP BY ALL"""

ACCOUNT_TAKEOVERS_SQL = _BURSTS + f""",
successes AS (
  SELECT user_id, epoch_s AS t, ip FROM login_events WHERE event_type = 'success'
  QUALIFY row_number() OVER (PARTITION BY user_id, epoch_s ORDER BY ip NULLS FIRST) = 1),
led AS (
  SELECT b.user_id, b.first_s, b.last_s, b.fails, min(s.t) AS t
  FROM bursts b JOIN successes s ON s.user_id = b.user_id AND s.t > b.first_s + 2 GROUP BY ALL)
SELECT l.user_id, {_TS.format('l.t')} AS success_ts, s.ip, count(*) AS bursts, CAST(sum(l.fails) AS BIGINT) AS fails,
       {_TS.format('min(l.first_s)')} AS first_fail_ts
FROM led l JOIN successes s ON s.user_id = l.user_id AND s.t = l.t
WHERE l.t - l.last_s <= 600 GROUP BY l.user_id, l.t, s.ip"""

# Spread the lowest account over shared addresses until nothing changes.
LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE used AS (SELECT DISTINCT user_id, ip FROM login_events WHERE event_type = 'success' AND ip IS NOT NULL),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b USING (ip)),
reached(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
grouped AS (SELECT a AS user_id, min(b) AS group_id, count(*) AS accounts FROM reached GROUP BY a)
SELECT user_id, group_id, accounts FROM grouped"""
