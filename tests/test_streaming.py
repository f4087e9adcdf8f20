"""Streams against batch: closing at end of input, late rows, restarts."""

import os
import time

import pytest

from clicklens.operators import bloom, hot_items, traffic
from clicklens.sources.tables import SHOP_ACTIONS, TOPIC_RECORDS
from clicklens.sources.topic import topic_actions
from clicklens.streaming import jobs as sjobs
from tests.tiny import ROWS, actions


def _write_files(spark, folder, batches):
    """One Parquet file per batch, with increasing modification times so they are read in order."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, rows in enumerate(batches):
        path = f"{folder}/b{i:03d}"
        spark.createDataFrame(rows, SHOP_ACTIONS).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (base + i, base + i))
    return f"{folder}/*"


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_hot_items_equals_batch(spark, scratch):
    src = _write_files(spark, f"{scratch}/in", [ROWS[:4], ROWS[4:8], ROWS[8:]])
    got = sjobs.stream_hot_items(spark, src, f"{scratch}/run", max_files=1)
    want = hot_items.hot_items_top_n(actions(spark))
    cols = ["item_id", "window_end", "cnt", "row_num"]
    assert _rows(got, cols) == _rows(want, cols)


def test_marker_closes_windows_without_trailing_action(spark, scratch):
    rows = [r for r in ROWS if r[3] != "fav"]
    src = _write_files(spark, f"{scratch}/in", [rows])
    got = sjobs.stream_item_counts(spark, src, f"{scratch}/run")
    assert got.count() == 50
    open_run = sjobs.stream_item_counts(spark, src, f"{scratch}/open", close=False, delay="0 seconds")
    assert open_run.count() == 25


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, scratch):
    folder = f"{scratch}/in"
    src = _write_files(spark, folder, [ROWS[:5]])
    run = f"{scratch}/run"
    sjobs.stream_pv(spark, src, run, max_files=1, close=False)
    _write_files(spark, f"{scratch}/in2", [ROWS[5:]])
    os.rename(f"{scratch}/in2/b000", f"{folder}/b001")
    got = sjobs.stream_pv(spark, src, run, max_files=1)
    want = traffic.pv_hourly(actions(spark))
    assert _rows(got, ["metric", "window_end", "cnt"]) == _rows(want, ["metric", "window_end", "cnt"])


def test_uv_streams_equal_batch(spark, scratch):
    src = _write_files(spark, f"{scratch}/in", [ROWS[:3], ROWS[3:7], ROWS[7:]])
    exact = sjobs.stream_uv_exact(spark, src, f"{scratch}/exact", max_files=1)
    live = sjobs.stream_uv_live(spark, src, f"{scratch}/live", max_files=1)
    cols = ["metric", "window_end", "cnt"]
    assert _rows(exact, cols) == _rows(traffic.uv_exact(actions(spark)), cols)
    assert _rows(live, cols) == _rows(bloom.uv_bloom(actions(spark)), cols)


def test_late_rows_follow_the_batch_lagged_watermark(spark, scratch):
    # Every row is a view; times are seconds after the epoch, one file per micro-batch.
    batches = [[3600], [7300], [3650], [3660, 7250], [30000]]
    rows = [[(1, 1, 1, "pv", t) for t in b] for b in batches]
    src = _write_files(spark, f"{scratch}/in", rows)
    got = sjobs.stream_pv(spark, src, f"{scratch}/run", max_files=1, close=False, delay="0 seconds", drop_late=True)
    assert sorted((r.window_end // 1000, r.cnt) for r in got.collect()) == [(7200, 2), (10800, 2)]


def test_rankings_come_as_windows_close_and_keep_no_item_in_state(spark, scratch):
    # Times are seconds after the epoch, one file per micro-batch. The last view is late for the windows that end by 900.
    views = [[(1, 1, 1, "pv", 0)], [(1, 2, 1, "pv", 1000)], [(1, i, 1, "pv", 1001) for i in range(3, 40)], [(2, 1, 1, "pv", 100)]]
    src, run = _write_files(spark, f"{scratch}/in", views), f"{scratch}/run"
    options = {"max_files": 1, "delay": "0 seconds", "drop_late": True, "n": 1}
    sjobs.stream_hot_items(spark, src, run, close=False, **options)
    assert spark.read.format("statestore").load(f"{run}/checkpoint").count() == 12
    got = sjobs.stream_hot_items(spark, src, run, **options)
    want = [(end * 1000, 1, 1 if end <= 900 else 2, 1) for end in range(300, 3601, 300)] + [(end * 1000, 2, 1, 1) for end in range(3900, 4501, 300)]
    assert _rows(got, ["window_end", "item_id", "cnt", "row_num"]) == want


def test_item_windows_come_once_and_keep_no_item_in_state(spark, scratch):
    # Times are seconds after the epoch, one file per micro-batch. The last view is late for the windows that end by 900.
    views = [[(1, 1, 1, "pv", 0)], [(1, 2, 1, "pv", 1000)], [(1, i, 1, "pv", 1001) for i in range(3, 40)], [(2, 1, 1, "pv", 100)]]
    src, run = _write_files(spark, f"{scratch}/in", views), f"{scratch}/run"
    options = {"max_files": 1, "delay": "0 seconds", "drop_late": True}
    early = sjobs.stream_item_counts(spark, src, run, close=False, **options)
    assert _rows(early, ["item_id", "window_end", "cnt"]) == [(1, end * 1000, 1) for end in (300, 600, 900)]
    assert spark.read.format("statestore").load(f"{run}/checkpoint").count() == 12
    want = [(1, end * 1000, 1 if end <= 900 else 2) for end in range(300, 3601, 300)]
    want += [(i, end * 1000, 1) for i in range(2, 40) for end in range(1200, 4501, 300)]
    got = sjobs.stream_item_counts(spark, src, run, **options)
    assert _rows(got, ["item_id", "window_end", "cnt"]) == want


def test_changelog_stream_replays_to_the_batch_ranking(spark, scratch):
    src = _write_files(spark, f"{scratch}/in", [ROWS[:3], ROWS[3:6], ROWS[6:8], ROWS[8:]])
    changes = sjobs.stream_hot_items_changelog(spark, src, f"{scratch}/run", max_files=1).collect()
    state = set()
    for b in sorted({r.batch_id for r in changes}):
        rows = [r for r in changes if r.batch_id == b]
        for r in rows:
            if not r.is_add:
                state.discard((r.item_id, r.window_end, r.cnt, r.row_num))
        for r in rows:
            if r.is_add:
                state.add((r.item_id, r.window_end, r.cnt, r.row_num))
    want = {tuple(r) for r in hot_items.hot_items_top_n(actions(spark)).select("item_id", "window_end", "cnt", "row_num").collect()}
    assert state == want
    assert len({r.batch_id for r in changes}) > 1
    assert sorted(os.listdir(f"{scratch}/run/rankings")) == ["0", "1"]


def test_changelog_stream_counts_late_views_and_keeps_no_window_state(spark, scratch):
    src = _write_files(spark, f"{scratch}/in", [ROWS[8:], ROWS[:1], ROWS[5:8], ROWS[1:5]])
    changes = sjobs.stream_hot_items_changelog(spark, src, f"{scratch}/run", max_files=1).collect()
    state = set()
    for r in sorted(changes, key=lambda r: (r.batch_id, r.is_add)):
        (state.add if r.is_add else state.remove)((r.item_id, r.window_end, r.cnt, r.row_num))
    assert state == {(r.item_id, r.window_end, r.cnt, r.row_num) for r in hot_items.hot_items_top_n(actions(spark)).collect()}
    assert not os.path.exists(f"{scratch}/run/checkpoint/state")


def _topic_files(spark, folder, batches):
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, rows in enumerate(batches):
        path = f"{folder}/t{i:03d}"
        spark.createDataFrame(rows, TOPIC_RECORDS).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (base + i, base + i))
    return f"{folder}/*"


def _records():
    """Topic records made up for the test: the tiny log as messages, a redelivery and a retry."""
    import datetime as dt

    recs = []
    for off, (u, i, c, b, t) in enumerate(ROWS):
        payload = f"{u},{i},{c},{b},{t}".encode()
        recs.append(("hotitems", off % 2, off, None, payload, dt.datetime.fromtimestamp(t, dt.timezone.utc), 0))
    bad = ("hotitems", 0, 100, None, b"\xff\xfe", recs[0][5], 0)
    return recs, bad


def test_topic_streams_count_each_message_once(spark, scratch):
    recs, bad = _records()
    copy = recs[2]
    retry = ("hotitems", 1, 200, None, recs[4][4], recs[4][5], 0)
    batches = [recs[:4] + [bad], recs[4:8] + [copy], recs[8:] + [retry, copy]]
    src = _topic_files(spark, f"{scratch}/in", batches)
    all_recs = spark.createDataFrame([r for b in batches for r in b], "topic string, kafka_partition int, "
                                     "kafka_offset long, msg_key binary, payload binary, publish_ts timestamp, ts_type int")
    want_actions = topic_actions(all_recs)
    cols = ["kafka_partition", "kafka_offset", "user_id", "item_id", "category_id", "behavior", "ts"]
    got = sjobs.topic_ingest_job(spark, src, f"{scratch}/ingest", max_files=1)
    assert _rows(got, cols) == _rows(want_actions, cols)
    ranked = sjobs.hot_items_stream_job(spark, src, f"{scratch}/hot", max_files=1)
    rcols = ["item_id", "window_end", "cnt", "row_num"]
    batch_actions = want_actions.select("user_id", "item_id", "category_id", "behavior", "ts")
    assert _rows(ranked, rcols) == _rows(hot_items.hot_items_top_n(batch_actions), rcols)
    pv = sjobs.page_view_stream_job(spark, src, f"{scratch}/pv", max_files=1)
    assert _rows(pv, ["metric", "window_end", "cnt"]) == _rows(traffic.pv_hourly(batch_actions), ["metric", "window_end", "cnt"])


def test_topic_ingest_restarts_without_loss_or_repeats(spark, scratch):
    recs, _ = _records()
    folder = f"{scratch}/in"
    src = _topic_files(spark, folder, [recs[:5]])
    run = f"{scratch}/run"
    sjobs.topic_ingest_job(spark, src, run, max_files=1)
    _topic_files(spark, f"{scratch}/in2", [recs[5:] + [recs[1]]])
    os.rename(f"{scratch}/in2/t000", f"{folder}/t001")
    got = sjobs.topic_ingest_job(spark, src, run, max_files=1)
    assert sorted(r.kafka_offset for r in got.collect()) == list(range(len(recs)))


def test_late_rows_are_an_error_unless_dropped(spark, scratch):
    src = _write_files(spark, f"{scratch}/in", [[(1, 1, 1, "pv", t)] for t in (3600, 17300, 27300, 3650)])
    with pytest.raises(RuntimeError, match="came after the watermark"):
        sjobs.stream_pv(spark, src, f"{scratch}/run", max_files=1, close=False, delay="0 seconds")


def test_topic_streams_lose_nothing_out_of_order_or_after_a_restart(spark, scratch):
    recs, _ = _records()
    recs = [*recs[:6], ("hotitems", 5, 77, None, b"1,2,3,pv,1704100000", recs[0][5], 0), *recs[6:]][::-1]
    folder, later = f"{scratch}/in", f"{scratch}/in2"
    src = _topic_files(spark, folder, [[r] for r in recs[:4]])
    sjobs.page_view_stream_job(spark, src, f"{scratch}/pv", max_files=1, close=False)
    everything = topic_actions(spark.createDataFrame(recs, TOPIC_RECORDS)).select("user_id", "item_id", "category_id", "behavior", "ts")
    sjobs.topic_ingest_job(spark, src, f"{scratch}/ingest", max_files=1)
    sjobs.uv_live_stream_job(spark, src, f"{scratch}/live", max_files=1)
    _topic_files(spark, later, [[r] for r in recs[4:]])
    for i in range(len(recs) - 4):
        os.rename(f"{later}/t{i:03d}", f"{folder}/t{i + 100:03d}")
    cols = ["metric", "window_end", "cnt"]
    assert sjobs.topic_ingest_job(spark, src, f"{scratch}/ingest", max_files=1).count() == len(recs)
    assert _rows(sjobs.uv_live_stream_job(spark, src, f"{scratch}/live", max_files=1), cols) == _rows(bloom.uv_bloom(everything), cols)
    assert _rows(sjobs.page_view_stream_job(spark, src, f"{scratch}/pv", max_files=1), cols) == _rows(traffic.pv_hourly(everything), cols)


def test_a_time_in_milliseconds_makes_no_other_row_late(spark, scratch):
    recs, _ = _records()
    # Made up: the first line's time is given in milliseconds by mistake, so its view lies in the year 55000.
    ahead = ("hotitems", 3, 900, None, f"7,10,100,pv,{ROWS[0][4] * 1000}".encode(), recs[0][5], 0)
    recs = [ahead, *recs]
    batch = topic_actions(spark.createDataFrame(recs, TOPIC_RECORDS)).select("user_id", "item_id", "category_id", "behavior", "ts").persist()
    cols, ranked = ["metric", "window_end", "cnt"], ["item_id", "window_end", "cnt", "row_num"]
    for name, files in (("one", [recs]), ("several", [recs[:1], recs[1:6], recs[6:]])):
        src = _topic_files(spark, f"{scratch}/{name}", files)
        assert _rows(sjobs.page_view_stream_job(spark, src, f"{scratch}/{name}-pv", max_files=1), cols) == _rows(traffic.pv_hourly(batch), cols)
        assert _rows(sjobs.unique_visitor_stream_job(spark, src, f"{scratch}/{name}-uv", max_files=1), cols) == _rows(traffic.uv_exact(batch), cols)
        assert _rows(sjobs.hot_items_stream_job(spark, src, f"{scratch}/{name}-hot", max_files=1), ranked) == _rows(hot_items.hot_items_top_n(batch), ranked)
        assert _rows(sjobs.uv_live_stream_job(spark, src, f"{scratch}/{name}-live", max_files=1), cols) == _rows(bloom.uv_bloom(batch), cols)
        path = f"{scratch}/{name}-log"
        for i, part in enumerate(files):
            lines = [("log", 100 * i + n, r[4].decode()) for n, r in enumerate(part)]
            spark.createDataFrame(lines, "file_name string, line_no long, line string").coalesce(1).write.parquet(f"{path}/{i}")
        got = sjobs.stream_log_replay(spark, f"{path}/*", f"{scratch}/{name}-replay", max_files=1)
        assert _rows(got, ranked[:3]) == _rows(hot_items.item_window_counts(batch), ranked[:3])


DAY = 86400


def test_abandoned_carts_over_a_restart(spark, scratch):
    carts = [(1, 10, 1, "cart", 1000), (1, 10, 1, "cart", 1000), (1, 10, 1, "cart", 5000), (2, 10, 1, "cart", 1000), (3, 11, 1, "cart", 1000), (4, 12, 1, "cart", 1000), (4, 12, 1, "buy", 999), (5, 13, 1, "cart", 9), (None, 13, 1, "cart", 9)]
    folder = f"{scratch}/in"
    src = _write_files(spark, folder, [carts])
    assert sjobs.abandoned_carts_stream_job(spark, src, f"{scratch}/run", max_files=1, close=False).count() == 0
    # Bought at the last second, one second too late, and at once; the cart action of 5000 is in time for the first purchase too.
    bought = [(1, 10, 1, "buy", 1000 + DAY), (2, 10, 1, "buy", 1001 + DAY), (3, 11, 1, "buy", 1000), (5, 13, 1, "Buy", 10), (3, 11, 1, "cart", 1000)]
    _write_files(spark, f"{scratch}/in2", [bought])
    os.rename(f"{scratch}/in2/b000", f"{folder}/b001")
    got = sjobs.abandoned_carts_stream_job(spark, src, f"{scratch}/run", max_files=1)
    cols = ["user_id", "item_id", "cart_ts"]
    assert sorted(map(str, got.collect())) == sorted(f"Row(user_id={u}, item_id={i}, cart_ts={t})" for u, i, t in [(2, 10, 1000), (4, 12, 1000), (5, 13, 9), (None, 13, 9)])
    in_one_go = sjobs.abandoned_carts_stream_job(spark, src, f"{scratch}/other")
    assert got.exceptAll(in_one_go).count() == in_one_go.exceptAll(got).count() == 0 and got.columns == cols
