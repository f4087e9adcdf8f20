"""Window edges, ties, repeats and collisions on the tiny log."""

from pyspark.sql import functions as F

from clicklens.operators import bloom, hot_items, traffic
from clicklens.plans import sql as sqlplans
from tests.tiny import T0, actions, ranking_by_window


def _ranking(df):
    out = {}
    for r in df.orderBy("window_end", "row_num").collect():
        out.setdefault((r.window_end // 1000) - T0, []).append((r.item_id, r.cnt))
    return out


def test_item_window_counts_shape(spark):
    counts = hot_items.item_window_counts(actions(spark))
    assert counts.count() == 50
    assert counts.agg(F.sum("cnt")).first()[0] == 12 * 7


def test_top_n_edges_and_ties(spark):
    assert _ranking(hot_items.hot_items_top_n(actions(spark))) == ranking_by_window()


def test_top_two_cut(spark):
    expected = {k: v[:2] for k, v in ranking_by_window().items()}
    assert _ranking(hot_items.hot_items_top_n(actions(spark), n=2)) == expected


def test_sql_forms_equal_dataframe_form(spark):
    df = actions(spark)
    ref = sorted(hot_items.hot_items_top_n(df, n=2).collect())
    sqlplans.register_actions(df, "tiny_actions")
    one = sqlplans.hot_items_sql(spark, "tiny_actions", n=2).select("item_id", "window_end", "cnt", "row_num")
    sqlplans.register_item_counts(df, "tiny_counts")
    two = sqlplans.hot_items_view_sql(spark, "tiny_counts", n=2)
    assert sorted(one.collect()) == ref
    assert sorted(two.collect()) == ref


def test_hourly_traffic(spark):
    df = actions(spark)
    pv = {r.window_end: r.cnt for r in traffic.pv_hourly(df).collect()}
    uv = {r.window_end: r.cnt for r in traffic.uv_exact(df).collect()}
    bl = {r.window_end: r.cnt for r in bloom.uv_bloom(df).collect()}
    small = {r.window_end: r.cnt for r in bloom.uv_bloom(df, bits=2).collect()}
    h1, h2 = (T0 + 3600) * 1000, (T0 + 7200) * 1000
    assert pv == {h1: 6, h2: 1}
    assert uv == {h1: 4, h2: 1}
    assert bl == {h1: 4, h2: 1}
    assert small == {h1: 3, h2: 1}
    running = sorted((r.window_end, r.cnt) for r in bloom.uv_bloom_running(df).collect())
    assert running == [(h1, 1), (h1, 2), (h1, 3), (h1, 4), (h2, 1)]


def test_salted_forms_agree_with_direct(spark):
    df = actions(spark)
    direct = sorted(traffic.pv_hourly(df).collect())
    assert sorted(traffic.pv_salted_total(df).collect()) == direct
    last = (
        traffic.pv_running_total(df).groupBy("window_end").agg(F.max("cnt").alias("cnt")).collect()
    )
    assert sorted((r.window_end, r.cnt) for r in last) == sorted((r.window_end, r.cnt) for r in direct)


def test_report_layout(spark):
    rep = {r.window_end: r.report for r in hot_items.hot_items_report(actions(spark)).collect()}
    text = rep[(T0 + 3600) * 1000]
    assert text == (
        "=" * 35 + "\n"
        "Window end: 2024-01-01 01:00:00.0\n"
        "NO 1: item ID = 20 views = 3\n"
        "NO 2: item ID = 10 views = 2\n"
        "NO 3: item ID = 30 views = 1\n" + "=" * 31 + "\n\n"
    )
    assert len(rep) == 24
