"""Laws and error bounds for jobs whose exact output is open, and brute-force checks of helpers."""

import os
import random

import pytest
from pyspark.sql import functions as F

from clicklens.operators import approx, bloom, hot_items, traffic
from clicklens.operators.ranking import ranking_changelog
from clicklens.operators.scan import earlier_max
from clicklens.sources.tables import read_shop_actions
from clicklens import runs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_salted_partials_laws(spark, odd):
    acts = read_shop_actions(spark, odd)
    parts = traffic.pv_salted_partials(acts)
    per = parts.groupBy("window_end").agg(F.count("*").alias("n"), F.sum("cnt").alias("s"), F.min("cnt").alias("m"))
    pv = {r.window_end: r.cnt for r in traffic.pv_hourly(acts).collect()}
    rows = per.collect()
    assert {r.window_end: r.s for r in rows} == pv
    assert all(r.n <= 10 and r.m >= 1 for r in rows)
    assert set(r.metric for r in parts.collect()) <= {str(i) for i in range(10)}
    assert sorted(parts.collect()) == sorted(traffic.pv_salted_partials(acts).collect())


def test_running_total_laws(spark, odd):
    acts = read_shop_actions(spark, odd)
    pv = {r.window_end: r.cnt for r in traffic.pv_hourly(acts).collect()}
    parts = {(r.window_end, int(r.metric)): r.cnt for r in traffic.pv_salted_partials(acts).collect()}
    run = traffic.pv_running_total(acts).collect()
    by_hour = {}
    for r in run:
        by_hour.setdefault(r.window_end, []).append(r)
    for we, rs in by_hour.items():
        cnts = sorted(r.cnt for r in rs)
        assert len(set(cnts)) == len(cnts) and cnts[-1] == pv[we]
        salts = sorted(s for (w, s) in parts if w == we)
        assert {r.metric for r in rs} == {str(salts[0])}
        assert cnts == [sum(parts[(we, s)] for s in salts[: i + 1]) for i in range(len(salts))]


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact


def test_hourly_and_daily_estimates_within_bounds(spark, data_root):
    acts = read_shop_actions(spark, os.path.join(data_root, "sf0.01"))
    exact = {r.window_end: r.cnt for r in traffic.uv_exact(acts).collect()}
    est = {r.window_end: r.uv_estimate for r in approx.uv_hourly_approx(acts).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k], 0.05) for k in exact)
    daily = {r.day: r.uv for r in traffic.daily_pv_uv(acts).collect()}
    total = acts.where(F.col("behavior") == "pv").select("user_id").distinct().count()
    dest = {r.day: r.uv_estimate for r in approx.uv_daily_approx(acts).collect()}
    assert set(dest) == set(daily) | {None}
    assert all(_within(dest[k], daily[k], 0.05) for k in daily)
    assert _within(dest[None], total, 0.05)


def test_item_visitor_estimates_within_bounds(spark, odd):
    acts = read_shop_actions(spark, odd)
    views = acts.where(F.col("behavior") == "pv")
    exact = {
        (r.item_id, r.window_end): r.n
        for r in views.groupBy("item_id", ((F.floor(F.col("ts") / 3600) + 1) * 3600000).alias("window_end"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    est = {(r.item_id, r.window_end): r.visitors_estimate for r in approx.item_visitors_approx(acts).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k], 0.05) for k in exact)


def test_changelog_applied_to_old_gives_new(spark, odd):
    acts = read_shop_actions(spark, odd)
    old_acts = acts.where(F.col("item_id") % 3 != 0)
    old = {tuple(r) for r in hot_items.hot_items_top_n(old_acts).select("item_id", "window_end", "cnt", "row_num").collect()}
    new = {tuple(r) for r in hot_items.hot_items_top_n(acts).select("item_id", "window_end", "cnt", "row_num").collect()}
    changes = hot_items.hot_items_changelog(old_acts, acts).collect()
    retract = {(r.item_id, r.window_end, r.cnt, r.row_num) for r in changes if not r.is_add}
    add = {(r.item_id, r.window_end, r.cnt, r.row_num) for r in changes if r.is_add}
    assert retract == old - new and add == new - old
    assert (old - retract) | add == new


def test_rank_within_brute_force(spark):
    rng = random.Random(7)
    rows = sorted({(rng.randrange(3), rng.randrange(1 << 20)) for _ in range(3000)})
    df = spark.createDataFrame(rows, "g long, v long")
    got = {(r.g, r.v): r.rank for r in bloom.rank_within(df, "g", "v", bucket_bits=8).collect()}
    want = {}
    for g in range(3):
        for i, v in enumerate(sorted(v for gg, v in rows if gg == g)):
            want[(g, v)] = i + 1
    assert got == want


def test_earlier_max_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for f in ("a", "b", "c"):
        for pos in range(1, 400):
            rows.append((f, pos, None if rng.random() < 0.1 else rng.randrange(1000)))
    df = spark.createDataFrame(rows, "f string, pos long, v long")
    got = {(r.f, r.pos): r.earlier_max for r in earlier_max(df, "f", "pos", "v", block_rows=16).collect()}
    for f, pos, _ in rows:
        prev = [v for ff, p, v in rows if ff == f and p < pos and v is not None]
        assert got[(f, pos)] == (max(prev) if prev else None)


def test_bitmap_buckets_count_the_same_bits(spark, odd):
    acts = read_shop_actions(spark, odd)
    bits = bloom.uv_bitmap_build(acts)
    packed = bloom.bucket_counts(bloom.bitmap_buckets(bits))
    assert sorted(packed.collect()) == sorted(bloom.bit_counts(bits).collect())


def test_bloom_resume_rerun_emits_nothing(spark, data_root, scratch):
    from clicklens.plans.jobs import bloom_load, seed_store
    from clicklens.sinks.bitmap_store import BitmapStore
    from clicklens.sources.tables import read_visitor_bits

    d = os.path.join(data_root, "sf0.001")
    store = BitmapStore(spark, f"{scratch}/state")
    seed_store(store, read_visitor_bits(spark, d))
    acts = read_shop_actions(spark, d)
    first = bloom_load(spark, store, acts, f"{scratch}/run1")
    assert first.count() > 0
    again = bloom_load(spark, store, acts, f"{scratch}/run2")
    assert again.count() == 0
    merged = sorted(bloom.latest_uv_counts(acts, read_visitor_bits(spark, d)).collect())
    assert sorted(store.counts().collect()) == merged


def test_strict_load_fails_on_a_bad_line_and_writes_nothing(spark, scratch):
    from clicklens.plans.jobs import strict_log_load

    # Made-up log lines; the third is cut short.
    good = [("f1", 1, "1,2,3,pv,4"), ("f1", 2, "5,6,7,cart,8")]
    lines = spark.createDataFrame(good + [("f2", 1, "1,2,3")], "file_name string, line_no long, line string")
    with pytest.raises(Exception, match="f2:1"):
        strict_log_load(spark, lines, f"{scratch}/bad")
    assert not os.path.exists(f"{scratch}/bad/actions/_SUCCESS")
    ok = strict_log_load(spark, spark.createDataFrame(good, lines.schema), f"{scratch}/good")
    assert ok.count() == 2


def test_log_ingest_reload_replaces_a_files_rows(spark, scratch):
    from clicklens.plans.jobs import log_ingest_job

    # Made-up log lines of two files.
    schema = "file_name string, line_no long, line string"
    first = spark.createDataFrame(
        [("f1", 1, "1,2,3,pv,1704067200"), ("f2", 1, "5,6,7,cart,1704067300"), ("f2", 2, "x")], schema
    )
    table, quarantine = f"{scratch}/t", f"{scratch}/q"
    log_ingest_job(spark, first, table, quarantine)
    reload = spark.createDataFrame([("f1", 1, "1,2,3,pv,1704067200"), ("f1", 2, "9,9,9,pv,1704067201")], schema)
    got = log_ingest_job(spark, reload, table, quarantine)
    assert sorted((r.file_name, r.line_no) for r in got.collect()) == [("f1", 1), ("f1", 2), ("f2", 1)]


def test_hot_items_approx_within_bounds(spark, odd):
    acts = read_shop_actions(spark, odd)
    got = approx.hot_items_approx(acts)
    exact = hot_items.item_window_counts(acts)
    top = hot_items.hot_items_top_n(acts)
    per_window = {r.window_end: r.n for r in top.groupBy("window_end").agg(F.max("row_num").alias("n")).collect()}
    fifth = {r.window_end: r.cnt for r in top.where("row_num = 5").collect()}
    listed = got.join(exact, ["item_id", "window_end"]).collect()
    counts = {}
    for r in listed:
        counts[r.window_end] = counts.get(r.window_end, 0) + 1
        assert abs(r.cnt_estimate - r.cnt) <= 0.02 * r.cnt
        if r.window_end in fifth:
            assert r.cnt >= 0.98 * fifth[r.window_end]
    assert counts == per_window
    must = exact.join(top.where("row_num = 5").select("window_end", F.col("cnt").alias("c5")), "window_end")
    must = must.where(F.col("cnt") > F.col("c5") * 1.02).select("item_id", "window_end")
    assert must.join(got, ["item_id", "window_end"], "left_anti").count() == 0


def test_windows_of_equally_viewed_items_are_listed(spark):
    many = spark.range(100_000).selectExpr("id AS user_id", "id AS item_id", "1 AS category_id", "'pv' AS behavior", "1704067200L AS ts")
    per_window = approx.hot_items_approx(many).groupBy("window_end").count().collect()
    assert len(per_window) == 12 and {r["count"] for r in per_window} == {5}


def test_reload_replaces_moved_corrected_and_emptied_rows(spark, scratch):
    from clicklens.plans.jobs import current_rows, log_ingest_job

    schema = "file_name string, line_no long, line string"
    table, quarantine = f"{scratch}/t", f"{scratch}/q"
    log_ingest_job(spark, spark.createDataFrame([("f1", 1, "1,2,3,pv,1704067200"), ("f1", 2, "x"), ("f2", 1, "5,6,7,pv,1704067200")], schema), table, quarantine)
    fixed = spark.createDataFrame([("f1", 1, "1,2,3,pv,1704967200"), ("f1", 2, "1,2,3,pv,1704967200")], schema)
    got = log_ingest_job(spark, fixed, table, quarantine)
    assert sorted((r.file_name, r.line_no, r.ts) for r in got.collect()) == [("f1", 1, 1704967200), ("f1", 2, 1704967200), ("f2", 1, 1704067200)]
    assert current_rows(spark, quarantine, f"{table}-loads").count() == 0
    got = log_ingest_job(spark, spark.createDataFrame([], schema), table, quarantine, files=["f1"])
    assert [r.file_name for r in got.collect()] == ["f2"]


def test_ranks_and_counts_are_bigint_in_every_ranking(spark, odd):
    from clicklens import runs

    for job in (runs.hot_items_top_n, runs.hot_items_view_sql, runs.hot_items_sql, runs.hot_items_sql_job, runs.hot_items_all_sql_job, runs.hot_items_by_visitors):
        types = dict(job(spark, odd).dtypes)
        assert types["row_num"] == types["window_end"] == "bigint", job.__name__
