"""Most viewed items (and categories) per sliding or tumbling hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import PAGE_VIEW, SLIDING_SIZE_SECONDS, SLIDING_SLIDE_SECONDS, hour_end_ms
from clicklens.operators.ranking import leaderboard_report, ranking_changelog, top_n_of_many, top_n_of_spans
from clicklens.operators.views import page_views
from clicklens.operators.windows import sliding_counts, sliding_counts_and_distinct, sliding_spans, sliding_spans_and_distinct

TOP_N = 5


def item_window_counts(
    actions: DataFrame,
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
    behavior: str = PAGE_VIEW,
) -> DataFrame:
    """Views per item per sliding window: item_id, window_end (epoch ms), cnt."""
    views = page_views(actions, behavior).select("item_id", "ts")
    return sliding_counts(views, ["item_id"], size_seconds, slide_seconds).select(
        "item_id", "window_end", "cnt"
    )


def rank_items(counts: DataFrame, n: int = TOP_N, value: str = "cnt") -> DataFrame:
    """Top ``n`` items per window by ``value`` descending, ties to the lower item id."""
    return top_n_of_many(counts, "item_id", value, n)


def hot_items_top_n(
    actions: DataFrame,
    n: int = TOP_N,
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
    behavior: str = PAGE_VIEW,
) -> DataFrame:
    """The ``n`` most viewed items of every sliding window, ranked from 1."""
    spans = sliding_spans(page_views(actions, behavior).select("item_id", "ts"), ["item_id"], size_seconds, slide_seconds)
    return top_n_of_spans(spans, "item_id", "cnt", n, size_seconds, slide_seconds).select("item_id", "window_end", "cnt", "row_num")


def hot_items_hourly_top_n(actions: DataFrame, n: int = TOP_N, behavior: str = PAGE_VIEW) -> DataFrame:
    """The ``n`` most viewed items of every clock hour, ranked from 1."""
    counts = (
        page_views(actions, behavior)
        .groupBy("item_id", hour_end_ms("ts").alias("window_end"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
    )
    return rank_items(counts, n).select("item_id", "window_end", "cnt", "row_num")


def hot_categories_top_n(
    actions: DataFrame,
    n: int = TOP_N,
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
    behavior: str = PAGE_VIEW,
) -> DataFrame:
    """The ``n`` most viewed categories of every sliding window; views without a category are left out."""
    views = page_views(actions, behavior).where(F.col("category_id").isNotNull()).select("category_id", "ts")
    spans = sliding_spans(views, ["category_id"], size_seconds, slide_seconds)
    ranked = top_n_of_spans(spans, "category_id", "cnt", n, size_seconds, slide_seconds)
    return ranked.select("category_id", "window_end", "cnt", "row_num")


def item_window_visitors(
    actions: DataFrame,
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
    behavior: str = PAGE_VIEW,
) -> DataFrame:
    """Views and distinct viewers per item per sliding window."""
    views = page_views(actions, behavior).select("item_id", "user_id", "ts")
    both = sliding_counts_and_distinct(views, ["item_id"], "user_id", size_seconds, slide_seconds)
    return both.select("item_id", "window_end", "cnt", F.col("distinct_cnt").alias("visitors"))


def hot_items_by_visitors(
    actions: DataFrame,
    n: int = TOP_N,
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
    behavior: str = PAGE_VIEW,
) -> DataFrame:
    """The ``n`` items with the most distinct viewers per sliding window, so one crawler counts once."""
    views = page_views(actions, behavior).select("item_id", "user_id", "ts")
    spans = sliding_spans_and_distinct(views, ["item_id"], "user_id", size_seconds, slide_seconds).withColumnRenamed("distinct_cnt", "visitors")
    return top_n_of_spans(spans.drop("cnt"), "item_id", "visitors", n, size_seconds, slide_seconds).select("item_id", "window_end", "visitors", "row_num")


def hot_items_report(actions: DataFrame, n: int = TOP_N, behavior: str = PAGE_VIEW) -> DataFrame:
    """One leaderboard text per sliding window listing its top items."""
    return leaderboard_report(hot_items_top_n(actions, n, behavior=behavior))


def hot_items_changelog(old_actions: DataFrame, new_actions: DataFrame, n: int = TOP_N) -> DataFrame:
    """Changes turning the ranking of ``old_actions`` into the ranking of ``new_actions``."""
    old = hot_items_top_n(old_actions, n)
    new = hot_items_top_n(new_actions, n)
    return ranking_changelog(old, new).select("is_add", "item_id", "window_end", "cnt", "row_num")


def hot_items_daily_top_n(actions: DataFrame, n: int = TOP_N, behavior: str = PAGE_VIEW) -> DataFrame:
    """The ``n`` most viewed items of every UTC calendar day, ranked from 1."""
    from clicklens.functions import day_of

    counts = (
        page_views(actions, behavior)
        .groupBy("item_id", day_of("ts").alias("day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
    )
    ranked = top_n_of_many(counts, "item_id", n=n, partition="day")
    return ranked.select("item_id", "day", "cnt", "row_num")
