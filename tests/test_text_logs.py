"""Jobs on header-less comma-separated logs."""

import pytest

from shoplens.jobs import logins, orders, report
from shoplens.sources.logs import ALL_LOGS, LOGIN_LOG

from data_folders import data_dir

# made-up rows, one per log, in the order of the columns
ROWS = {
    "user_behavior": "1,7,3,pv,1748736000\n1,7,,pv,1748736001\n2,8,3,buy,1748736002",
    "marketing_events": "d1,CLICK,chirp,1748736000500\nd1,UNINSTALL,chirp,1748736000500\nd2,,,1748736000500",
    "ad_clicks": "1,5,velmora,,1748736000",
    "login_events": "1,192.0.2.7,fail,1748736000\n1,192.0.2.7,success,1748736001",
    "order_events": "1,create,,1748736000\n1,pay,abc,1748736009",
    "receipts": "abc,quickpay,1748830000",
}


def write(folder, **changed):
    for name, lines in (ROWS | changed).items():
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(lines + "\n")
    return folder


def test_report_counts_every_log(spark, scratch_dir):
    rows = {str(r[0]): tuple(r[1:]) for r in report.daily_report(spark, write(scratch_dir)).collect()}
    assert rows == {"2025-06-01": (2, 1, 2, 1, 1, 1, 0), "2025-06-02": (0, 0, 0, 0, 0, 0, 1)}


@pytest.mark.parametrize(
    "line",
    ["x,192.0.2.7,fail,1748736000", "1,192.0.2.7,fail,1748736000.5", "1,192.0.2.7,fail", "1,192.0.2.7,fail,1748736000,9"],
)
def test_a_value_that_does_not_fit_fails_every_job(spark, scratch_dir, line):
    folder = write(scratch_dir, login_events=f"{ROWS['login_events']}\n{line}")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        report.daily_report(spark, folder).collect()
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        logins.login_log(spark, folder).select("event_type").collect()


def test_text_and_parquet_give_the_same_result(spark, scratch_dir):
    small = data_dir("sf0.001")
    as_is = {"quote": "", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for spec in ALL_LOGS:
        spark.read.parquet(f"{small}/{spec.name}.parquet").write.options(**as_is).csv(f"{scratch_dir}/{spec.name}.csv")
    for job in (report.daily_report, orders.order_pay_status, logins.login_fail_bursts):
        assert sorted(job(spark, scratch_dir).collect()) == sorted(job(spark, small).collect())


def test_a_missing_log_is_named(spark, scratch_dir):
    with pytest.raises(Exception, match=f"{LOGIN_LOG.name}.csv"):
        logins.login_fail_pairs(spark, scratch_dir)
