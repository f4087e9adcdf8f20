"""Sessions, purchases and other visitor jobs against brute force over rows made up here."""

import collections
import datetime as dt
import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from clicklens.operators import purchases, sessions, visitors
from clicklens.operators.quantiles import least_covering
from clicklens.plans import jobs, revisions
from clicklens.sources.log_lines import valid_actions
from clicklens.sources.tables import TOPIC_RECORDS
from clicklens.sources.topic import topic_actions
from tests.tiny import actions


def _made_up(n, seed, span=20_000):
    rng = random.Random(seed)
    kinds = ["pv", "pv", "buy", "cart", "PV", None]
    # Visitor 0 does half of everything.
    return [(rng.choice([0, 0, 0, 1, 2, 3]), rng.randrange(12), rng.choice([1, 2, None]), rng.choice(kinds), rng.randrange(-span, span)) for _ in range(n)]


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_sessions_equal_a_walk_through_each_visitors_actions(spark):
    rows = [(9, 1, 1, "pv", 0), (9, 1, 1, "pv", 1799), (9, 2, 1, "buy", 3598), (9, 2, 1, "pv", 5398)] + _made_up(300, 1, 60_000)
    want, by_visitor = [], collections.defaultdict(list)
    for r in rows:
        by_visitor[r[0]].append(r)
    for user, acts in by_visitor.items():
        acts.sort(key=lambda r: r[4])
        visits = [[acts[0]]]
        for a in acts[1:]:
            if a[4] - visits[-1][-1][4] >= 1800:
                visits.append([])
            visits[-1].append(a)
        want += [(user, v[0][4], v[-1][4], len(v), sum(a[3] == "pv" for a in v), sum(a[3] == "buy" for a in v), len({a[1] for a in v})) for v in visits]
    got = _rows(sessions.visitor_sessions(actions(spark, rows)))
    assert got == sorted(want)
    assert [r for r in got if r[0] == 9] == [(9, 0, 3598, 3, 2, 1, 2), (9, 5398, 5398, 1, 1, 0, 1)]


def test_items_bought_together_whatever_the_shares(spark):
    rows = _made_up(400, 2)
    bought = {(r[0], r[1]) for r in rows if r[3] == "buy"}
    buyers = collections.defaultdict(set)
    for user, item in bought:
        buyers[item].add(user)
    want, lists = [], {}
    for item in buyers:
        others = sorted((-len(buyers[item] & buyers[o]), o) for o in buyers if o != item and buyers[item] & buyers[o])[:5]
        lists[item] = others
        want += [(item, i, o, -n, -n / len(buyers[item])) for i, (n, o) in enumerate(others, 1)]
    offers = []
    for user in {u for u, _ in bought}:
        score = collections.Counter()
        for item in (i for u, i in bought if u == user):
            score.update({o: -n for n, o in lists[item]})
        best = sorted((-s, i) for i, s in score.items() if (user, i) not in bought)[:5]
        offers += [(user, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    for share in (2, 1000):
        assert _rows(purchases.also_bought_items(actions(spark, rows), items_per_share=share)) == sorted(want)
        assert _rows(purchases.visitor_recommendations(actions(spark, rows), items_per_share=share)) == sorted(offers)


def test_a_buyer_of_many_items_is_spread_over_tasks(spark):
    bought = spark.range(2000).select(F.lit(1).alias("user_id"), F.col("id").alias("item_id"))
    pairs = purchases._bought_together(bought, 100)
    assert pairs.count() == 2000 * 1999 // 2
    shares = bought.select(F.pmod(F.xxhash64("item_id"), F.lit(20)).alias("share")).groupBy("share").count()
    assert shares.count() == 20 and shares.agg(F.max("count")).first()[0] < 200


@pytest.mark.parametrize("bucket", [1, 7, 1000])
def test_quantiles_of_counted_values(spark, bucket):
    rng = random.Random(3)
    rows = [(k, rng.randrange(-20, 60), rng.randrange(1, 9)) for k in range(6) for _ in range(rng.randrange(1, 30))]
    counted = collections.Counter()
    for k, v, n in rows:
        counted[k, v] += n
    df = spark.createDataFrame([(k, v, n) for (k, v), n in counted.items()], "k int, v long, n long")
    for percent in (1, 50, 99, 100):
        want = {}
        for k in {k for k, _ in counted}:
            values = sorted(itertools.chain.from_iterable([v] * n for (key, v), n in counted.items() if key == k))
            want[k] = values[math.ceil(len(values) * percent / 100) - 1]
        assert dict(_rows(least_covering(df, "k", "v", percent, bucket, "q"))) == want


def test_retention_adds_up_to_daily_visitors(spark):
    rows = _made_up(300, 4, 5 * 86400)
    got = visitors.visitor_retention(actions(spark, rows)).collect()
    days = {(r[0], r[4] // 86400) for r in rows if r[3] == "pv"}
    by_day = collections.Counter()
    for r in got:
        by_day[(r.cohort_day - dt.date(1970, 1, 1)).days + r.days_later] += r.visitors
    assert by_day == collections.Counter(d for _, d in days)
    assert sum(r.cohort_size for r in got if r.days_later == 0) == len({u for u, _ in days})
    assert all(r.retention == r.visitors / r.cohort_size for r in got)


def test_crawlers_are_filtered_by_day(spark, scratch):
    people = [(u, u % 7, 1, "pv", 100 + d * 86400) for u in range(1, 100) for d in range(2)]
    crawler = [(0, i % 50, 1, "pv", i) for i in range(3000)]
    shopper = [(200, i, 1, "pv", i) for i in range(3000)] + [(200, 1, 1, "cart", 5)]
    rows = people + crawler + shopper + [(0, 1, 1, "pv", 86400)]
    found = jobs.crawler_filter_job(spark, actions(spark, rows), scratch)
    assert _rows(found) == [(dt.date(1970, 1, 1), 0, 3000, 50, 3000 / 6099)]
    written = spark.read.parquet(f"{scratch}/views")
    assert written.count() == 99 * 2 + 3000 + 1
    # A rerun of the first day replaces that day alone.
    again = jobs.crawler_filter_job(spark, actions(spark, [r for r in people if r[4] < 86400]), scratch)
    assert again.count() == 0
    assert dict(_rows(spark.read.parquet(f"{scratch}/views").groupBy("day").count())) == {dt.date(1970, 1, 1): 99, dt.date(1970, 1, 2): 100}


def test_unknown_behaviours_are_set_aside_unchanged(spark, scratch):
    rows = _made_up(200, 5)
    clean = jobs.clean_actions_job(spark, actions(spark, rows), scratch)
    known = [r for r in rows if r[3] in ("pv", "cart", "fav", "buy")]
    assert {(r[0], r[1], r[3], r[4]) for r in known} == {(r.user_id, r.item_id, r.behavior, r.ts) for r in clean.collect()}
    assert clean.groupBy("item_id").agg(F.count_distinct("category_id").alias("n")).where("n > 1").isEmpty()
    aside = spark.read.parquet(f"{scratch}/quarantine")
    assert collections.Counter(map(tuple, aside.collect())) == collections.Counter(r for r in rows if r not in known)


def _messages(spark, days):
    """Made-up topic records: per publish day, (offset, payload) pairs published at noon."""
    rows = []
    for day, messages in days.items():
        at = dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
        rows += [("hotitems", 0, offset, None, payload.encode(), at, 0) for offset, payload in messages]
    return spark.createDataFrame(rows, TOPIC_RECORDS)


def test_revisions_resume_and_repeat_nothing(spark, scratch, monkeypatch):
    noon = 1704110400  # 2024-01-01 12:00 UTC
    days = {
        1: [(1, f"1,5,1,pv,{noon}"), (1, f"1,5,1,pv,{noon}"), (2, f"2,5,1,pv,{noon}"), (3, "not a line")],
        2: [(4, f"1,6,1,pv,{noon + 5}"), (5, f"3,6,1,pv,{noon + 86400}"), (6, f"9,9,9,buy,{noon}")],
        3: [(7, f"4,6,1,pv,{noon + 9}"), (8, "1,2,3")],
    }
    first, second = (noon // 3600 + 1) * 3_600_000, ((noon + 86400) // 3600 + 1) * 3_600_000
    day = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    want = [(day[0], first, 2, 2, 2), (day[1], first, 1, 3, 2), (day[1], second, 1, 1, 1), (day[2], first, 1, 4, 3)]

    assert _rows(revisions.traffic_revisions_job(spark, _messages(spark, {1: days[1]}), scratch)) == want[:1]
    # The next run breaks off before its day is marked as finished.
    write = revisions.write_table

    def stops(df, path, *rest):
        if "/finished/" in path:
            raise RuntimeError("stopped")
        write(df, path, *rest)

    monkeypatch.setattr(revisions, "write_table", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        revisions.traffic_revisions_job(spark, _messages(spark, days), scratch)
    monkeypatch.undo()
    everything = _messages(spark, days)
    for _ in range(2):
        assert _rows(revisions.traffic_revisions_job(spark, everything, scratch)) == want
    assert _rows(revisions.traffic_revisions_job(spark, everything, scratch, again_from=day[1])) == want
    assert _rows(revisions.current_counts(spark, scratch)) == [(first, 4, 3), (second, 1, 1)]
    assert sorted(r.kafka_offset for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == [3, 8]


def test_lost_actions_can_be_loaded_again(spark, scratch, data_root):
    folder = os.path.join(data_root, "odd")
    table, lines, records = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("shop_actions", "log_lines", "topic_records"))
    first = jobs.source_reconciliation_job(spark, table, lines, records, f"{scratch}/first")
    lost = spark.read.parquet(f"{scratch}/first/lost")
    assert lost.schema.simpleString() == "struct<user_id:bigint,item_id:bigint,category_id:int,behavior:string,ts:bigint>"
    assert lost.count() == first.agg(F.sum("lost")).first()[0] > 0
    assert lost.exceptAll(valid_actions(lines, keep=()).unionByName(topic_actions(records).select(*lost.columns))).isEmpty()
    again = jobs.source_reconciliation_job(spark, table.unionByName(lost), lines, records, f"{scratch}/again")
    assert again.agg(F.sum("lost")).first()[0] == 0


def test_sources_are_compared_without_hash_tables_of_their_actions(spark):
    schema = "user_id long, item_id long, category_id int, behavior string, ts long"
    a, b, c = (1, 1, 1, "pv", 5), (1, 1, None, None, 5), (1, 1, 1, "PV", 5)
    sources = {"table": [a, a, b], "log": [b, c, c], "topic": [c, b]}
    got = jobs.actions_by_source({s: spark.createDataFrame(rows, schema) for s, rows in sources.items()})
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(*a, True, False, False), (*b, True, True, True), (*c, False, True, True)], key=str)
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan


def test_published_lines_give_back_their_files(spark, scratch):
    lines = [("a", n, f"line {n} of a") for n in range(1, 13)] + [("b", 1, ""), ("b", 2, "  x\t"), ("é", 1, "x"), ("é", 2, "x")]
    messages = jobs.topic_publish_ordered_job(spark, spark.createDataFrame(lines, "file_name string, line_no long, line string"), scratch)
    files = collections.defaultdict(list)
    for m in messages.collect():
        assert [h.key for h in m.headers] == ["file_name", "line_no"] and m.key is None
        files[m.headers[0].value.decode()].append((int(m.headers[1].value), m.value))
    assert sorted((f, n, text) for f, found in files.items() for n, text in found) == sorted(lines)
