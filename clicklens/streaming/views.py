"""Streaming page views with an event-time watermark, and the windowed plans over them.

The watermark is assigned before the view filter, so every action (page
view or not) moves event time forward. A plain ``behavior = 'pv'`` filter
would be pushed below the watermark by the optimizer; the filter is written
to mention the event time, which keeps it above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import (
    OFFSET_BITS,
    PAGE_VIEW,
    SLIDING_SIZE_SECONDS,
    SLIDING_SLIDE_SECONDS,
    event_time,
    is_view,
    salt,
    visitor_offset,
)
from clicklens.operators.traffic import SALT_BUCKETS, SALT_COLUMNS


def with_event_time(stream: DataFrame, ts: str = "ts") -> DataFrame:
    return stream.withColumn("event_time", event_time(ts))


def watermarked_views(stream: DataFrame, delay: str = "0 seconds", behavior: str = PAGE_VIEW) -> DataFrame:
    """Views of a stream that has ``event_time``, with the watermark taken over all actions."""
    return only_views(stream.withWatermark("event_time", delay), behavior)


def only_views(watermarked: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    return watermarked.where(F.when(is_view("behavior", behavior), F.col("event_time")).isNotNull())


def _end(window_col: str = "window") -> F.Column:
    return F.unix_millis(F.col(f"{window_col}.end")).alias("window_end")


def views_and_closed_windows(views: DataFrame, seen: DataFrame | None = None, size_seconds: int = SLIDING_SIZE_SECONDS,
                             slide_seconds: int = SLIDING_SLIDE_SECONDS) -> DataFrame:
    """Every view as it comes (item_id, ts) and, in rows of their own, the sliding windows that close (closed, in epoch milliseconds).

    The state holds one count per open window, whatever the number of items.
    ``seen`` are the views that open windows, if not ``views`` themselves: where
    these come from another stateful step, its input will do, so that it runs once.
    """
    window = F.window("event_time", f"{size_seconds} seconds", f"{slide_seconds} seconds")
    closed = (views if seen is None else seen).groupBy(window).agg(F.count(F.lit(1)).alias("cnt")).select(_end().alias("closed"))
    return views.select("item_id", "ts").unionByName(closed, allowMissingColumns=True)


def hourly_views(views: DataFrame, size: str = "1 hour") -> DataFrame:
    agg = views.groupBy(F.window("event_time", size)).agg(F.count(F.lit(1)).alias("cnt"))
    return agg.select(F.lit("pv").alias("metric"), _end(), "cnt")


def salted_partials(views: DataFrame, buckets: int = SALT_BUCKETS, size: str = "1 hour") -> DataFrame:
    agg = views.groupBy(F.window("event_time", size), salt(SALT_COLUMNS, buckets).alias("salt")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return agg.select(F.col("salt").cast("string").alias("metric"), _end(), "cnt")


def hourly_visitors(views: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct visitors per hour: one state entry per (hour, visitor), evicted with the hour."""
    keyed = views.withColumn("window", F.window("event_time", size))
    distinct = keyed.dropDuplicates(["window", "user_id"])
    agg = distinct.groupBy("window").agg(F.count(F.lit(1)).alias("cnt"))
    return agg.select(F.lit("uv").alias("metric"), _end(), "cnt")


def live_bloom_visitors(views: DataFrame, size: str = "1 hour", bits: int = OFFSET_BITS) -> DataFrame:
    """Distinct visitor offsets per hour; in update mode each batch emits the hours it changed.

    The (hour, offset) deduplication state is the hourly bitmap.
    """
    keyed = views.select(F.window("event_time", size).alias("window"), visitor_offset("user_id", bits).alias("bit_offset"))
    distinct = keyed.dropDuplicates(["window", "bit_offset"])
    agg = distinct.groupBy("window").agg(F.count(F.lit(1)).alias("cnt"))
    return agg.select(F.lit("uv").alias("metric"), _end(), "cnt")
