"""Column expressions on small hand-made rows."""

import pytest
from pyspark.sql import functions as F

from clicklens.functions import hour_end_ms, salt, sliding_ends_from_pane, pane_index, utc_text_ms, visitor_offset
from clicklens.sources.log_lines import parse_line


def _offset_py(user_id: int, bits: int = 29) -> int:
    h = 0
    for ch in str(user_id):
        h = (h * 61 + ord(ch)) % (1 << 64)
    return h & ((1 << bits) - 1)


# Offsets of the one-hash bitmap with seed 61 and 2^29 bits.
OFFSET_VECTORS = [
    (0, 48),
    (42, 3222),
    (-5, 2798),
    (543462, 398203944),
    (9223372036854775807, 206843804),
    (1386072, 506989027),
    (3000800, 506989027),
]


def test_visitor_offset_vectors(spark):
    df = spark.createDataFrame([(u,) for u, _ in OFFSET_VECTORS], "user_id long")
    got = dict(df.select("user_id", visitor_offset("user_id").alias("o")).collect())
    assert got == dict(OFFSET_VECTORS)


def test_visitor_offset_matches_plain_loop(spark):
    ids = [-9223372036854775808, -1, 1, 7, 10, 99, 123456789, 2**62 + 12345, 999999999999]
    df = spark.createDataFrame([(u,) for u in ids], "user_id long")
    for bits in (6, 29, 40):
        got = dict(df.select("user_id", visitor_offset("user_id", bits).alias("o")).collect())
        assert got == {u: _offset_py(u, bits) for u in ids}


def test_hour_end_and_panes(spark):
    df = spark.createDataFrame([(0,), (3599,), (3600,), (1704067200,), (-1,)], "ts long")
    rows = df.select("ts", hour_end_ms("ts").alias("e"), pane_index("ts").alias("p")).collect()
    got = {r.ts: (r.e, r.p) for r in rows}
    assert got[0] == (3600000, 0)
    assert got[3599] == (3600000, 11)
    assert got[3600] == (7200000, 12)
    assert got[1704067200] == (1704070800000, 5680224)
    assert got[-1] == (0, -1)


def test_sliding_ends_cover_twelve_windows(spark):
    df = spark.createDataFrame([(1704067499,)], "ts long")
    ends = df.select(F.explode(sliding_ends_from_pane(pane_index("ts"))).alias("e")).collect()
    ends = sorted(r.e for r in ends)
    assert len(ends) == 12
    assert ends[0] == 1704067500000 and ends[-1] == 1704067500000 + 11 * 300000
    assert all(e - 3600000 <= 1704067499000 < e for e in ends)


def test_sliding_size_must_be_multiple_of_slide():
    with pytest.raises(ValueError):
        sliding_ends_from_pane(F.lit(0), 3600, 7)


def test_utc_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(1748826300000,), (1748826300150,)], "ms long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r.t for r in df.orderBy("ms").select(utc_text_ms("ms").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2025-06-02 01:05:00.0", "2025-06-02 01:05:00.1"]


def test_salt_is_deterministic_and_in_range(spark):
    df = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") * 7).alias("b"))
    s1 = df.select("a", salt(["a", "b"]).alias("s")).collect()
    s2 = df.select("a", salt(["a", "b"]).alias("s")).collect()
    assert s1 == s2
    assert {r.s for r in s1} == set(range(10))


# Ingest cases, made up for the test: each line and whether the strict format accepts it.
LINE_CASES = [
    ("1,2,3,pv,4", ("valid", 1, 2, 3, "pv", 4)),
    ("1,2,3,pv,4,x", ("valid", 1, 2, 3, "pv", 4)),
    ('1,2,3,"pv",4', ("valid", 1, 2, 3, '"pv"', 4)),
    ("1,2,3,,4", ("valid", 1, 2, 3, "", 4)),
    ("+1,-2,3,PV,4", ("valid", 1, -2, 3, "PV", 4)),
    ("007,2,3,pv,4,,,", ("valid", 7, 2, 3, "pv", 4)),
    ("1,2,3, pv ,4", ("valid", 1, 2, 3, " pv ", 4)),
    ("1,2,3,pv,4,\r", ("valid", 1, 2, 3, "pv", 4)),
    ("1,2,3,pv", "invalid"),
    ("1,2,3,pv,", "invalid"),
    ("1,2,2147483648,pv,4", "invalid"),
    ("1,2,-2147483648,pv,4", ("valid", 1, 2, -2147483648, "pv", 4)),
    ("9223372036854775808,2,3,pv,4", "invalid"),
    ("1.0,2,3,pv,4", "invalid"),
    (" 1,2,3,pv,4", "invalid"),
    ("1,2,3,pv,4\r", "invalid"),
    ("1,2,3,pv,4\n", "invalid"),
    ("﻿1,2,3,pv,4", "invalid"),
    ("user_id,item_id,category_id,behavior,timestamp", "invalid"),
    ("", "invalid"),
    ("1,2,,pv,4", "invalid"),
    ("1,2,3,pv,４", "invalid"),
    ("1,,3,pv,4", "invalid"),
    ("++1,2,3,pv,4", "invalid"),
]


def test_strict_line_format(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINE_CASES)], "i int, line string")
    rows = df.select("i", parse_line("line").alias("p")).orderBy("i").collect()
    for r, (line, expected) in zip(rows, LINE_CASES):
        p = r.p
        if expected == "invalid":
            assert p.reason is not None, line
        else:
            assert p.reason is None, (line, p.reason)
            assert (p.user_id, p.item_id, p.category_id, p.behavior, p.ts) == expected[1:], line
