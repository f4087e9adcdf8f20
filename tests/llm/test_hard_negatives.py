"""Hard negatives against a comparison of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def brute_force(rows, is_anchor, positives=5, negatives=5, percent=80, scale=256):
    usable = [(i, [math.floor(scale * x) for x in v], y) for i, v, y, _ in rows if i is not None and y is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for i, v, y in {r[0]: r for r in usable if is_anchor(r[0])}.values():
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, z) for j, w, z in usable if j != i and len(w) == len(v))
        for s, j, _ in [r for r in scored if r[2] == y][:positives]:
            near = [(t, n) for t, n, z in scored if z != y and percent * -s <= 100 * -t <= 100 * -s][:negatives]
            want += [(i, j, rank, n, -s, -t) for rank, (t, n) in enumerate(near, 1)]
    return sorted(want)


def made_up(n, size, clusters, seed):
    r = random.Random(seed)
    centres = [[r.gauss(0, 1) for _ in range(size)] for _ in range(clusters)]
    return [(i, [c + r.gauss(0, 0.3) for c in r.choice(centres)], r.randrange(4), "clash") for i in range(n)]


@pytest.mark.parametrize("page", [64, 4096])
def test_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch, page):
    for name, value in {"PAGE": page, "LEAF": 8, "FAN": 4, "BLOCK": 16, "SAMPLE": 100}.items():
        monkeypatch.setattr(hn, name, value)
    rows = made_up(900, 6, 7, 1) + [(5000 + i, [0.5] * 6, i % 3, None) for i in range(80)] + [(6000, [1.0, 2.0], 1, None), (6001, [1.0, 2.0], 2, None), (6010, [1.0, 2.0], 1, None)]
    odd = [(7000, None, 1, None), (7010, [], 1, None), (7020, [None] * 6, 1, None), (7030, [math.nan] * 6, 1, None), (7040, [math.inf] + [1.0] * 5, 1, None), (7050, [1.0] * 6, None, None), (None, [1.0] * 6, 1, None), (7060, [0.0] * 6, 1, None)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found = hn.mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows + odd, lambda i: i % 10 == 0)


def test_repeated_rows_small_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1, None), (0, [1.0, 0.0], 1, None), (1, [1.0, 0.0], 1, None), (2, [0.9, 0.0], 2, None), (2, [0.9, 0.0], 2, None)]
    mine = lambda rows: sorted(map(tuple, hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()))
    assert mine(rows) == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)]
    assert mine(rows[:1]) == mine([]) == []
    with pytest.raises(Exception, match="too large"):
        mine([(0, [1e300], 1, None)])


def test_balls_outside_the_range_are_not_compared(monkeypatch):
    rows = made_up(4000, 8, 40, 2)
    vectors = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    tree = hn.CoverTree(np.arange(4000), np.array([r[2] for r in rows]), vectors)
    compared, compare = [], hn.Queries._compare
    monkeypatch.setattr(hn.Queries, "_compare", lambda self, tree, members, queries: (compared.append(len(members) * len(queries)), compare(self, tree, members, queries)))
    asked = np.arange(0, 4000, 100)
    fields = np.array([[i, rows[i][2], 1, hn._NONE, hn._NO_ID] for i in asked])
    queries = hn.Queries(asked, fields, vectors[asked], 5)
    queries.search(tree)
    assert sum(compared) < 0.5 * len(asked) * 4000
