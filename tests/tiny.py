"""A tiny hand-made action log with window edges, ties and repeat visitors.

T0 = 1704067200 is 2024-01-01 00:00:00 UTC. All rows are made up for the tests.
"""

T0 = 1704067200

ROWS = [
    (1, 10, 100, "pv", 1704067200),
    (2, 10, 100, "pv", 1704067210),
    (1, 20, 200, "pv", 1704067499),
    (3, 30, 300, "buy", 1704067499),
    (3, 20, 200, "pv", 1704067500),
    (1, 20, 200, "pv", 1704067800),
    (4, 30, 300, "cart", 1704069000),
    (12, 30, 300, "pv", 1704070799),
    (1, 10, 100, "pv", 1704070800),
    (5, 40, 400, "fav", 1704074400),
]

SCHEMA = "user_id long, item_id long, category_id int, behavior string, ts long"


def ranking_by_window():
    """Window end (seconds after T0) -> [(item_id, cnt), ...] in rank order."""
    out = {300: [(10, 2), (20, 1)], 600: [(10, 2), (20, 2)]}
    for s in range(900, 3301, 300):
        out[s] = [(20, 3), (10, 2)]
    out[3600] = [(20, 3), (10, 2), (30, 1)]
    out[3900] = [(20, 2), (10, 1), (30, 1)]
    out[4200] = [(10, 1), (20, 1), (30, 1)]
    for s in range(4500, 6901, 300):
        out[s] = [(10, 1), (30, 1)]
    out[7200] = [(10, 1)]
    return out


def actions(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else ROWS, SCHEMA)
