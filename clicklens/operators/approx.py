"""Approximate distinct counts from mergeable HyperLogLog sketches.

Sketches are built per clock hour (or per item and hour) and merged for
coarser periods, so a day or the whole span never re-reads the views. The
default of 2^14 registers gives a relative standard error near 0.8%; small
sets are held in the sketch's exact list mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import DAY_SECONDS, PAGE_VIEW, hour_end_ms
from clicklens.operators.ranking import top_n_of_spans
from clicklens.operators.views import page_views
from clicklens.operators.windows import sliding_spans

LG_CONFIG_K = 14


def hourly_visitor_sketches(actions: DataFrame, lg_k: int = LG_CONFIG_K, behavior: str = PAGE_VIEW) -> DataFrame:
    """One HLL sketch of viewing visitors per clock hour: (window_end, sketch)."""
    return (
        page_views(actions, behavior)
        .groupBy(hour_end_ms("ts").alias("window_end"))
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    )


def uv_hourly_approx(actions: DataFrame, lg_k: int = LG_CONFIG_K, behavior: str = PAGE_VIEW) -> DataFrame:
    """Estimated unique visitors per clock hour; repeats do not change the estimate."""
    return hourly_visitor_sketches(actions, lg_k, behavior).select(
        F.lit("uv").alias("metric"), "window_end", F.hll_sketch_estimate("sketch").cast("double").alias("uv_estimate")
    )


def uv_daily_approx(actions: DataFrame, lg_k: int = LG_CONFIG_K, behavior: str = PAGE_VIEW) -> DataFrame:
    """Estimated unique visitors per UTC day, plus a row with day null for the whole span.

    Hourly sketches are unioned into days, and the days into the total.
    """
    hourly = hourly_visitor_sketches(actions, lg_k, behavior)
    day = F.date_from_unix_date(F.floor((F.col("window_end") - F.lit(1)) / F.lit(DAY_SECONDS * 1000)).cast("int"))
    daily = hourly.groupBy(day.alias("day")).agg(F.hll_union_agg("sketch").alias("sketch"))
    rolled = daily.rollup("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    return rolled.select("day", F.hll_sketch_estimate("sketch").cast("double").alias("uv_estimate"))


def item_visitors_approx(actions: DataFrame, lg_k: int = LG_CONFIG_K, behavior: str = PAGE_VIEW) -> DataFrame:
    """Estimated distinct viewers per item per clock hour."""
    return (
        page_views(actions, behavior)
        .groupBy("item_id", hour_end_ms("ts").alias("window_end"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("visitors_estimate"))
    )


def hot_items_approx(
    actions: DataFrame,
    n: int = 5,
    size_seconds: int = 3600,
    slide_seconds: int = 300,
    behavior: str = PAGE_VIEW,
) -> DataFrame:
    """Top ``n`` items per sliding window in bounded memory, with counts as estimates.

    Items are counted per pane and panes added up per window. These aggregates
    spill to disk, so memory stays bounded with any number of items, and every
    window with views gets its rows; the estimates have no error. Sketches of
    frequent items would drop windows whose items are all viewed alike. Ties
    are broken by the lower item id.
    """
    spans = sliding_spans(page_views(actions, behavior), ["item_id"], size_seconds, slide_seconds)
    ranked = top_n_of_spans(spans, "item_id", "cnt", n, size_seconds, slide_seconds)
    return ranked.select("window_end", "row_num", "item_id", F.col("cnt").cast("double").alias("cnt_estimate"))
