"""What stores and sinks keep between loads: bitmaps by day, file states, message places."""

import os

import pytest

from clicklens.functions import visitor_offset
from clicklens.plans.jobs import bloom_load, file_by_file_load
from clicklens.sinks.bitmap_store import BitmapStore
from clicklens.sinks.topic import topic_messages
from tests.tiny import T0, actions

DAY = 86400
LINES = "file_name string, line_no long, line string"


def _lines(spark):
    """Made-up log lines: visitor 1 views in both files, visitor 2 in the second alone."""
    return spark.createDataFrame([("f1", 1, f"1,2,3,pv,{T0}"), ("f2", 1, f"1,2,3,pv,{T0 + 1}"), ("f2", 2, f"2,2,3,pv,{T0 + 2}")], LINES)


def test_a_load_reads_only_the_days_of_its_windows(spark, scratch):
    store = BitmapStore(spark, f"{scratch}/state")
    views = [(u, 1, 1, "pv", T0 + day * DAY) for day in range(5) for u in range(3)]
    bloom_load(spark, store, actions(spark, views), f"{scratch}/run")
    assert len([f for f in os.listdir(store.bits_path) if f.startswith("day=")]) == 5
    windows = spark.createDataFrame([((T0 + 2 * DAY + 3600) * 1000,)], "window_end long")
    wanted = store.bits(windows)
    assert wanted.count() == 3
    plan = wanted._jdf.queryExecution().executedPlan().toString()
    assert f"= {T0 // DAY + 2})" in plan.split("PartitionFilters: [", 1)[1].split("]")[0]


def test_a_load_that_stops_before_storing_its_bits_emits_them_again(spark, scratch, monkeypatch):
    store = BitmapStore(spark, f"{scratch}/state")

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(store, "add_bits", stop)
        with pytest.raises(OSError, match="stopped for the test"):
            bloom_load(spark, store, actions(spark), f"{scratch}/run1")
    again = sorted((r.window_end, r.cnt) for r in bloom_load(spark, store, actions(spark), f"{scratch}/run2").collect())
    assert again == [((T0 + 3600) * 1000, n) for n in (1, 2, 3, 4)] + [((T0 + 7200) * 1000, 1)]
    assert sorted((r.window_end, r.cnt) for r in store.counts().collect()) == [((T0 + 3600) * 1000, 4), ((T0 + 7200) * 1000, 1)]
    assert bloom_load(spark, store, actions(spark), f"{scratch}/run3").count() == 0


def test_counts_of_a_day_keep_hours_that_a_load_does_not_touch(spark, scratch):
    store = BitmapStore(spark, f"{scratch}/state")
    for i, at in enumerate((T0, T0 + 3600, T0 + DAY)):
        bloom_load(spark, store, actions(spark, [(7, 1, 1, "pv", at)]), f"{scratch}/run{i}")
    assert sorted(r.window_end // 1000 - T0 for r in store.counts().collect()) == [3600, 7200, DAY + 3600]


def test_the_state_after_each_file_can_be_read(spark, scratch):
    store = BitmapStore(spark, f"{scratch}/state")
    new = file_by_file_load(spark, _lines(spark), store, f"{scratch}/run")
    assert sorted((r.file_name, r.new_bits) for r in new.collect()) == [("f1", 1), ("f2", 1)]
    offsets = {r.u: r.o for r in spark.range(1, 3).select(visitor_offset("id").alias("o"), "id").withColumnRenamed("id", "u").collect()}
    assert [r.bit_offset for r in store.bits_after_file("f1").collect()] == [offsets[1]]
    assert {r.bit_offset for r in store.bits_after_file("f2").collect()} == set(offsets.values())


def test_messages_carry_the_place_of_their_line(spark):
    rows = topic_messages(_lines(spark)).collect()
    places = {tuple(bytes(h.value).decode() for h in r.headers): r.value for r in rows}
    assert places == {(r.file_name, str(r.line_no)): r.line for r in _lines(spark).collect()}
