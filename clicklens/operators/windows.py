"""Windowed counting for batch tables.

Tumbling windows are plain arithmetic on epoch seconds. Sliding windows are
counted in two steps. Rows are first counted per slide-long pane, combined
map-side, which keeps hot keys cheap. A pane then raises its key's count in the
first window that covers it and lowers it after the last, so a running sum over
a key's panes gives the count of every window. Windows in a row with equal counts
are kept as one span, from window ``at`` to before ``next``, numbered by their end
in slides. The windows themselves are only written out at the end: none of the
size/slide windows of a pane is shuffled, sorted or held in a hash table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import (
    SLIDING_SIZE_SECONDS,
    SLIDING_SLIDE_SECONDS,
    pane_index,
    panes_per_window,
)


def _spans(panes: DataFrame, keys: list[str], sums: dict[str, tuple[str, str]], size_seconds: int, slide_seconds: int) -> DataFrame:
    """Running sums per key for every span of sliding windows in which the first of them is above 0.

    ``panes`` has counts per key and pane. Each sum goes up by its first column
    in the first window that covers the pane, and down by its second column
    after the last. A key's rows meet in one task: two for each row of ``panes``.
    No span is longer than the windows that cover a pane.
    """
    covering = panes_per_window(size_seconds, slide_seconds)

    def change(at: int, side: int, sign: int) -> F.Column:
        return F.struct((F.col("pane") + F.lit(at)).alias("at"), *[(F.col(c[side]) * F.lit(sign)).alias(name) for name, c in sums.items()])

    changes = panes.repartition(*keys).select(*keys, F.inline(F.array(change(1, 0, 1), change(1 + covering, 1, -1))))
    by_time = Window.partitionBy(*keys).orderBy("at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Of several changes at one time, only the last is followed by a later one.
    steps = changes.select(*keys, "at", F.lead("at").over(by_time).alias("next"), *[F.sum(name).over(so_far).alias(name) for name in sums])
    return steps.where((F.col("next") > F.col("at")) & (F.col(next(iter(sums))) > 0))


def windows_of_spans(spans: DataFrame, slide_seconds: int = SLIDING_SLIDE_SECONDS) -> DataFrame:
    """One row per window of each span, with ``window_end`` in epoch milliseconds."""
    ends = spans.withColumn("at", F.explode(F.sequence("at", F.col("next") - 1))).drop("next")
    return ends.select(*[(F.col(c) * F.lit(slide_seconds * 1000)).alias("window_end") if c == "at" else c for c in ends.columns])


def sliding_counts(
    rows: DataFrame,
    keys: list[str],
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
    count_name: str = "cnt",
    ts: str = "ts",
) -> DataFrame:
    """Rows per key per sliding window: (keys..., window_end, count_name).

    Only windows holding at least one row appear.
    """
    return windows_of_spans(sliding_spans(rows, keys, size_seconds, slide_seconds, count_name, ts), slide_seconds)


def sliding_spans(
    rows: DataFrame,
    keys: list[str],
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
    count_name: str = "cnt",
    ts: str = "ts",
) -> DataFrame:
    """``sliding_counts`` as spans: (keys..., at, next, count_name)."""
    panes = rows.groupBy(*keys, pane_index(ts, slide_seconds).alias("pane")).agg(
        F.count(F.lit(1)).alias("pane_cnt")
    )
    return sliding_spans_of_panes(panes, keys, size_seconds, slide_seconds, count_name)


def sliding_spans_of_panes(
    panes: DataFrame,
    keys: list[str],
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
    count_name: str = "cnt",
) -> DataFrame:
    """``sliding_spans`` from rows counted before: (keys..., pane, pane_cnt), where a pane may have several rows."""
    return _spans(panes, keys, {count_name: ("pane_cnt", "pane_cnt")}, size_seconds, slide_seconds)


def sliding_counts_and_distinct(
    rows: DataFrame,
    keys: list[str],
    distinct_col: str,
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
    ts: str = "ts",
) -> DataFrame:
    """Rows and distinct ``distinct_col`` values per key per sliding window."""
    return windows_of_spans(sliding_spans_and_distinct(rows, keys, distinct_col, size_seconds, slide_seconds, ts), slide_seconds)


def sliding_spans_and_distinct(
    rows: DataFrame,
    keys: list[str],
    distinct_col: str,
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
    ts: str = "ts",
) -> DataFrame:
    """``sliding_counts_and_distinct`` as spans: (keys..., at, next, cnt, distinct_cnt).

    A value enters the windows with a pane that comes a window's length or more
    after its last one, and leaves them with a pane that none follows so soon.
    Of its rows in one pane, only the first can enter and only the last leave, so
    rows are shuffled once as they are, then as counts per (key, pane).
    """
    covering = panes_per_window(size_seconds, slide_seconds)
    seen = rows.select(*keys, distinct_col, pane_index(ts, slide_seconds).alias("pane"))
    by_time = Window.partitionBy(*keys, distinct_col).orderBy("pane")
    since, until = F.col("pane") - F.lag("pane").over(by_time), F.lead("pane").over(by_time) - F.col("pane")
    marked = seen.select(*keys, "pane", since.alias("since"), until.alias("until"))

    def apart(gap: str) -> F.Column:
        return F.count(F.when(F.col(gap).isNull() | (F.col(gap) >= covering), 1))

    panes = marked.groupBy(*keys, "pane").agg(F.count(F.lit(1)).alias("n"), apart("since").alias("entered"), apart("until").alias("left"))
    return _spans(panes, keys, {"cnt": ("n", "n"), "distinct_cnt": ("entered", "left")}, size_seconds, slide_seconds)
