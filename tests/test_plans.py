"""Plan shape: filters and columns reach the scan, no row-at-a-time Python,
no cartesian products, no single-partition windows in the batch jobs."""

import pytest

from shoplens.jobs import ads, logins, marketing, orders, traffic

from data_folders import data_dir

# Keyless sliding counts order their per-day block totals (one row per day)
# in one partition; no row-sized input is ever gathered that way.
BLOCK_TOTALS_IN_ONE_PARTITION = {"marketing_total"}
PANDAS_JOBS = {"reconcile_one_to_one", "approx_hot_items_daily"}
JOBS = [
    (m, n)
    for m in (traffic, marketing, ads, logins, orders)
    for n in dir(m)
    if n.upper() + "_SQL" in dir(m) or n in PANDAS_JOBS
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_plan_shape(spark, module, job):
    if job == "split_outcomes":
        pytest.skip("writes before it returns")
    plan = plan_text(getattr(module, job)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if job not in BLOCK_TOTALS_IN_ONE_PARTITION:
        assert "SinglePartition" not in plan
    if job not in PANDAS_JOBS:
        assert "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_page_view_filter_is_pushed_to_the_scan(spark):
    plan = plan_text(traffic.page_views(spark, data_dir("sf0.001")))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(behavior,pv)" in pushed
    assert "ReadSchema: struct<behavior:string,epoch_s:bigint>" in plan


def test_top_n_is_limited_before_the_shuffle(spark):
    plan = plan_text(traffic.hot_items_ranked(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_reconciliation_reads_each_log_once(spark):
    plan = plan_text(orders.reconciliation_daily(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 2
