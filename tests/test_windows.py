"""Sliding counts and rankings against plain loops over rows made up for the tests."""

from collections import defaultdict

from pyspark.sql import functions as F

from clicklens.operators.ranking import top_n, top_n_of_many, top_n_of_spans
from clicklens.operators.windows import sliding_counts, sliding_counts_and_distinct, sliding_spans


def test_visits_apart_by_about_a_window(spark):
    # Panes of one slide; a window covers 12. Visitor 1 comes back after 11, 12, 13 and 1 of them.
    rows = [(7, 1, pane * 300 + 5) for pane in (-3, 8, 20, 33, 34, 34)] + [(7, 2, 20 * 300), (None, 2, 0), (8, None, 299), (8, None, 300)]
    want = defaultdict(list)
    for item, user, ts in rows:
        for k in range(1, 13):
            want[item, (ts // 300 + k) * 300_000].append(user)
    df = spark.createDataFrame(rows, "item_id long, user_id long, ts long")
    both = {(r.item_id, r.window_end): (r.cnt, r.distinct_cnt) for r in sliding_counts_and_distinct(df, ["item_id"], "user_id").collect()}
    assert both == {k: (len(v), len(set(v))) for k, v in want.items()}
    assert sorted(map(str, sliding_counts(df, ["item_id"]).collect())) == sorted(f"Row(item_id={i}, window_end={e}, cnt={len(v)})" for (i, e), v in want.items())


def test_few_partitions_of_many_items_rank_alike(spark):
    ids = spark.range(3000).select(F.col("id").alias("item_id"), (F.col("id") % 3).alias("window_end"), (F.pmod(F.hash("id"), F.lit(40))).cast("long").alias("cnt"))
    few = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, None, 4)], ids.schema)
    counts = ids.unionByName(few)
    for n in (1, 5):
        want = top_n(counts, [F.desc("cnt"), F.asc("item_id")], n)
        assert sorted(map(str, top_n_of_many(counts, "item_id", n=n).collect())) == sorted(map(str, want.collect()))


def test_spans_rank_like_their_windows(spark):
    # Many items in the first hours, then few after a gap, and one item without an id.
    busy = spark.range(6000).select(F.pmod(F.hash("id"), F.lit(60)).cast("long").alias("item_id"), (F.pmod(F.xxhash64("id"), F.lit(15000)) - 7000).alias("ts"))
    rows = busy.unionByName(spark.createDataFrame([(1, 90000), (2, 90000), (2, 90400), (None, 90100)], busy.schema))
    for n in (1, 5):
        want = top_n(sliding_counts(rows, ["item_id"]), [F.desc("cnt"), F.asc("item_id")], n)
        got = top_n_of_spans(sliding_spans(rows, ["item_id"]), "item_id", n=n)
        assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
