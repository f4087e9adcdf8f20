"""Top-N per window, ranking changelogs and leaderboard reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import SLIDING_SIZE_SECONDS, SLIDING_SLIDE_SECONDS, panes_per_window, utc_text_ms
from clicklens.operators.windows import windows_of_spans


def top_n(
    counts: DataFrame,
    order: list[Column],
    n: int = 5,
    partition: str = "window_end",
    rank_col: str = "row_num",
) -> DataFrame:
    """Keep the first ``n`` rows of every partition in ``order``; ranks start at 1.

    ``row_number`` with a ``<= n`` filter is planned with a partial
    WindowGroupLimit before the shuffle, so each task sends at most ``n`` rows
    per window and no window's full item list is ever gathered.
    """
    w = Window.partitionBy(partition).orderBy(*order)
    ranked = counts.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col(rank_col) <= F.lit(n))


def top_n_of_many(counts: DataFrame, item: str, value: str = "cnt", n: int = 5, partition: str = "window_end", rank_col: str = "row_num") -> DataFrame:
    """``top_n`` by ``value`` descending, then ``item``, for few partitions of very many items.

    Sorting all items of every partition costs far more than counting them.
    Here each partition's items are first dealt into ``n`` groups. The best of
    every group are ``n`` different items, so none below the least of them is
    among the first ``n``, and only the few others are sorted.
    """
    least = _least_listed(counts, item, value, n, partition)
    bounded = counts.join(F.broadcast(least), F.col(partition).eqNullSafe(F.col("of")))
    able = bounded.where(F.col("least").isNull() | (F.col(value) >= F.col("least"))).select(*counts.columns)
    return top_n(able, [F.desc(value), F.asc(item)], n, partition, rank_col)


def _least_listed(counts: DataFrame, item: str, value: str, n: int, partition: str) -> DataFrame:
    """Per partition, a value that ``n`` different items reach; null if that isn't known: (of, least)."""
    group = F.pmod(F.xxhash64(item), F.lit(n)).alias("group")
    best = counts.groupBy(partition, group).agg(F.max(value).alias("best"))
    return best.groupBy(F.col(partition).alias("of")).agg(F.when(F.count(F.lit(1)) == n, F.min("best")).alias("least"))


def top_n_of_spans(
    spans: DataFrame,
    item: str,
    value: str = "cnt",
    n: int = 5,
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
    rank_col: str = "row_num",
) -> DataFrame:
    """``top_n_of_many`` for sliding windows, from spans of windows in which an item's value stays the same.

    A window's bound comes from the spans that begin with it. A span below the
    bounds of all windows that it may cover is left out as a whole, so windows
    are written out for few items only.
    """
    covering = panes_per_window(size_seconds, slide_seconds)
    least = _least_listed(spans, item, value, n, "at")
    before = least.select(F.explode(F.sequence(F.col("of") - (covering - 1), "of")).alias("start"), "least")
    lowest = before.groupBy("start").agg(F.when(F.count("least") == covering, F.min("least")).alias("lowest"))
    able = spans.join(F.broadcast(lowest), F.col("at") == F.col("start")).where(F.col("lowest").isNull() | (F.col(value) >= F.col("lowest")))
    counts = windows_of_spans(able.select(*spans.columns), slide_seconds)
    bounded = counts.join(F.broadcast(least), F.col("window_end") == F.col("of") * F.lit(slide_seconds * 1000), "left")
    listed = bounded.where(F.col("least").isNull() | (F.col(value) >= F.col("least"))).select(*counts.columns)
    return top_n(listed, [F.desc(value), F.asc(item)], n, rank_col=rank_col)


def ranking_changelog(
    old: DataFrame,
    new: DataFrame,
    key: str = "item_id",
    value: str = "cnt",
    partition: str = "window_end",
    rank_col: str = "row_num",
) -> DataFrame:
    """Retractions (is_add false) and additions (is_add true) turning ``old`` into ``new``.

    Both rankings hold one row per (window, rank), so a full outer join on
    that pair lines them up; rows equal on both sides cancel. Applying the
    retractions and then the additions to ``old`` gives ``new``.
    """
    o = old.select(partition, rank_col, F.col(key).alias("o_key"), F.col(value).alias("o_val"))
    n = new.select(partition, rank_col, F.col(key).alias("n_key"), F.col(value).alias("n_val"))
    j = o.join(n, [partition, rank_col], "full_outer")
    same = F.col("o_key").eqNullSafe(F.col("n_key")) & F.col("o_val").eqNullSafe(F.col("n_val"))

    def change(is_add: bool, k: str, v: str) -> Column:
        return F.when(
            F.col(k).isNotNull() & ~same,
            F.struct(
                F.lit(is_add).alias("is_add"),
                F.col(k).alias(key),
                F.col(partition).alias(partition),
                F.col(v).alias(value),
                F.col(rank_col).alias(rank_col),
            ),
        )

    changes = j.select(
        F.explode(F.array(change(False, "o_key", "o_val"), change(True, "n_key", "n_val"))).alias("c")
    )
    return changes.where(F.col("c").isNotNull()).select("c.*")


def leaderboard_report(
    ranking: DataFrame,
    key: str = "item_id",
    value: str = "cnt",
    partition: str = "window_end",
    rank_col: str = "row_num",
    title: str = "Window end",
    key_label: str = "item ID",
    value_label: str = "views",
) -> DataFrame:
    """One printable text block per window from a ranking of at most N rows per window.

    Layout: a rule of 35 ``=``; ``<title>: <UTC end>``; one line
    ``NO <rank>: <key_label> = <key> <value_label> = <value>`` per rank; a rule
    of 31 ``=`` and a blank line.
    """
    line = F.concat(
        F.lit("NO "),
        F.col(rank_col).cast("string"),
        F.lit(f": {key_label} = "),
        F.col(key).cast("string"),
        F.lit(f" {value_label} = "),
        F.col(value).cast("string"),
        F.lit("\n"),
    )
    grouped = ranking.groupBy(partition).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias("e")
    )
    body = F.array_join(F.transform("e", lambda x: x["l"]), "")
    report = F.concat(
        F.lit("=" * 35 + "\n"),
        F.lit(f"{title}: "),
        utc_text_ms(F.col(partition)),
        F.lit("\n"),
        body,
        F.lit("=" * 31 + "\n\n"),
    )
    return grouped.select(partition, report.alias("report"))
