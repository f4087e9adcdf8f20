"""Physical plans: filters reach the scan, top-N is limited before the shuffle, no Python runs."""

import os

import pytest

from clicklens import runs
from clicklens.operators import purchases
from clicklens.sources.tables import read_shop_actions


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLAN_JOBS = [
    "hot_items_top_n",
    "hot_items_sql",
    "hot_items_view_sql",
    "hot_categories_top_n",
    "hot_items_by_visitors",
    "pv_hourly",
    "uv_exact",
    "uv_bloom",
    "hourly_traffic_summary",
    "category_hourly_views",
    "daily_pv_uv",
]


@pytest.mark.parametrize("job", PLAN_JOBS)
def test_view_filter_is_pushed_to_the_scan(spark, tables, job):
    plan = _plan(getattr(runs, job)(spark, tables))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)" in plan


@pytest.mark.parametrize("job", PLAN_JOBS)
def test_no_python_evaluation(spark, tables, job):
    plan = _plan(getattr(runs, job)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("job", ["hot_items_top_n", "hot_items_sql", "hot_items_view_sql", "hot_items_hourly_top_n"])
def test_top_n_is_limited_before_the_shuffle(spark, tables, job):
    df = getattr(runs, job)(spark, tables)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(runs.item_window_counts(spark, tables))
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan


@pytest.mark.parametrize("job", ["item_window_counts", "item_window_visitors"])
def test_windows_are_written_out_last(spark, tables, job):
    above, below = getattr(runs, job)(spark, tables)._jdf.queryExecution().sparkPlan().toString().split("explode(sequence", 1)
    assert "Aggregate" not in above and "Aggregate" in below


@pytest.mark.parametrize("job", ["hot_items_report", "hot_items_approx", "hot_items_by_visitors"])
def test_only_items_that_may_be_listed_are_sorted(spark, tables, job):
    plan = _plan(getattr(runs, job)(spark, tables))
    assert plan.index("WindowGroupLimit") < plan.index("BroadcastHashJoin") < plan.index("explode(sequence")


@pytest.mark.parametrize("job", ["hot_items_view_sql", "hot_items_sql"])
def test_sql_sorts_only_items_that_may_be_listed(spark, tables, job):
    plan = _plan(getattr(runs, job)(spark, tables))
    assert plan.index("WindowGroupLimit") < plan.index("BroadcastHashJoin") < plan.index("explode(sequence")


@pytest.mark.parametrize("job", ["hot_items_top_n", "hot_items_sql", "hot_items_approx", "hot_categories_top_n", "hot_items_by_visitors"])
def test_windows_are_written_out_for_few_items_only(spark, tables, job):
    below = _plan(getattr(runs, job)(spark, tables)).split("explode(sequence", 1)[1]
    assert "BroadcastHashJoin" in below.split("Window [", 1)[0]


def test_visits_are_shuffled_once(spark, tables):
    # By visitor and item, then as counts by item and pane, then by item.
    plan = _plan(runs.item_window_visitors(spark, tables))
    assert plan.count("Exchange hashpartitioning") == 3


def test_purchase_delays_need_one_shuffle_and_no_join(spark, tables):
    plan = _plan(purchases.purchase_delays(read_shop_actions(spark, tables)))
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Aggregate" not in plan
