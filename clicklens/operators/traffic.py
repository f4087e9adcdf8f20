"""Hourly traffic: page views (direct and salted), unique visitors, funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import PAGE_VIEW, day_of, hour_end_ms, salt, visitor_offset
from clicklens.operators.views import page_views

SALT_BUCKETS = 10
SALT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("bigint")


def pv_hourly(actions: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Page views per clock hour under the single metric key ``pv``.

    The one hot key costs nothing here: the partial aggregate counts it in
    every task before the shuffle.
    """
    return (
        page_views(actions, behavior)
        .groupBy(hour_end_ms("ts").alias("window_end"))
        .agg(_count().alias("cnt"))
        .select(F.lit("pv").alias("metric"), "window_end", "cnt")
    )


def pv_salted_partials(actions: DataFrame, buckets: int = SALT_BUCKETS, behavior: str = PAGE_VIEW) -> DataFrame:
    """Partial hourly page views under up to ``buckets`` salt keys.

    The salt is a hash of the row, so reruns assign the same salt; the metric
    is the salt as decimal text.
    """
    views = page_views(actions, behavior)
    return (
        views.groupBy(hour_end_ms("ts").alias("window_end"), salt(SALT_COLUMNS, buckets).alias("salt"))
        .agg(_count().alias("cnt"))
        .select(F.col("salt").cast("string").alias("metric"), "window_end", "cnt")
    )


def running_totals(partials: DataFrame) -> DataFrame:
    """One running total per partial, in salt order within the hour.

    The metric stays that of the hour's first partial. Each window group holds
    at most one row per salt, so the frame is tiny.
    """
    salt_num = F.col("metric").cast("int")
    w = Window.partitionBy("window_end").orderBy(salt_num)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return partials.select(
        F.first("metric").over(upto).alias("metric"),
        "window_end",
        F.sum("cnt").over(upto).cast("bigint").alias("cnt"),
    )


def pv_running_total(actions: DataFrame, buckets: int = SALT_BUCKETS, behavior: str = PAGE_VIEW) -> DataFrame:
    return running_totals(pv_salted_partials(actions, buckets, behavior))


def salted_total(partials: DataFrame) -> DataFrame:
    """Sum the salted partials of each hour into one ``pv`` total."""
    return partials.groupBy("window_end").agg(F.sum("cnt").cast("bigint").alias("cnt")).select(
        F.lit("pv").alias("metric"), "window_end", "cnt"
    )


def pv_salted_total(actions: DataFrame, buckets: int = SALT_BUCKETS, behavior: str = PAGE_VIEW) -> DataFrame:
    return salted_total(pv_salted_partials(actions, buckets, behavior))


def uv_exact(actions: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Exact distinct viewing visitors per clock hour.

    Spark plans the distinct count as an aggregate on (hour, visitor) first,
    so the work spreads over visitors rather than sitting on one hour key.
    """
    return (
        page_views(actions, behavior)
        .groupBy(hour_end_ms("ts").alias("window_end"))
        .agg(F.count_distinct("user_id").cast("bigint").alias("cnt"))
        .select(F.lit("uv").alias("metric"), "window_end", "cnt")
    )


def behavior_counts_hourly(actions: DataFrame) -> DataFrame:
    """Rows per stored behaviour value per clock hour; null is its own group."""
    return actions.groupBy(hour_end_ms("ts").alias("window_end"), "behavior").agg(_count().alias("cnt"))


def daily_pv_uv(actions: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Page views and exact unique visitors per UTC calendar day."""
    return (
        page_views(actions, behavior)
        .groupBy(day_of("ts").alias("day"))
        .agg(_count().alias("pv"), F.count_distinct("user_id").cast("bigint").alias("uv"))
    )


def category_hourly_views(actions: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Views and distinct viewers per category per clock hour; views without a category are left out."""
    return (
        page_views(actions, behavior)
        .where(F.col("category_id").isNotNull())
        .groupBy("category_id", hour_end_ms("ts").alias("window_end"))
        .agg(_count().alias("cnt"), F.count_distinct("user_id").cast("bigint").alias("visitors"))
    )


def hourly_traffic_summary(actions: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """One dashboard row per hour: views, exact and Bloom-style visitors, views per visitor.

    Views are first reduced to one row per (hour, visitor); the visitor offset
    is then computed once per visitor and hour rather than per view, and
    projected into a column before the distinct count.
    """
    per_visitor = (
        page_views(actions, behavior)
        .groupBy(hour_end_ms("ts").alias("window_end"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    offsets = per_visitor.select("window_end", "n", visitor_offset("user_id").alias("bit_offset"))
    hourly = offsets.groupBy("window_end").agg(
        F.sum("n").cast("bigint").alias("pv"),
        _count().alias("uv"),
        F.count_distinct("bit_offset").cast("bigint").alias("uv_bloom"),
    )
    return hourly.select(
        "window_end", "pv", "uv", "uv_bloom", (F.col("pv") / F.col("uv")).cast("double").alias("views_per_visitor")
    )


# The behaviour values of the shop's funnel, in funnel order.
FUNNEL = ("pv", "fav", "cart", "buy")


def funnel_hourly(actions: DataFrame) -> DataFrame:
    """Per clock hour, distinct visitors at each funnel step and those who viewed and bought.

    Actions are first reduced to one row per (hour, visitor) with a flag per
    step, so an hour's visitors are counted by a plain aggregate.
    """
    flags = [F.max(F.when(F.col("behavior") == F.lit(b), 1).otherwise(0)).alias(b) for b in FUNNEL]
    per_visitor = actions.where(F.col("behavior").isin(*FUNNEL)).groupBy(
        hour_end_ms("ts").alias("window_end"), "user_id"
    ).agg(*flags)
    return per_visitor.groupBy("window_end").agg(
        *[F.sum(b).cast("bigint").alias(f"{b}_visitors") for b in FUNNEL],
        F.sum(F.col("pv") * F.col("buy")).cast("bigint").alias("viewed_and_bought"),
    )
