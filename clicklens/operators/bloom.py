"""Bloom-style unique visitors: one hash, a 2^29-bit bitmap per clock hour.

A visitor's bit offset comes from ``visitor_offset``. Collisions lose
visitors and nothing corrects for them, so the count never exceeds the exact
one. Bitmaps are kept as tables with one row per set bit,
(window_end, bit_offset); ``bitmap_buckets`` packs them into 4 KiB bitmaps
when a compact copy is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import OFFSET_BITS, PAGE_VIEW, hour_end_ms, visitor_offset
from clicklens.operators.views import page_views
from clicklens.session import materialize

# Bits per rank bucket: ranks are numbered inside buckets of 2^15 offsets, so
# no window function ever holds more than 32768 rows or one row per bucket.
RANK_BUCKET_BITS = 15


def visitor_offsets(actions: DataFrame, bits: int = OFFSET_BITS) -> DataFrame:
    """The bit offset of every distinct visitor of the table."""
    users = actions.select("user_id").distinct()
    return users.select("user_id", visitor_offset("user_id", bits).alias("bit_offset"))


def view_bits(views: DataFrame, bits: int = OFFSET_BITS) -> DataFrame:
    """Distinct (window_end, bit_offset) set by rows that are already page views.

    The offset is projected into a column before the aggregate: as an
    argument of a distinct aggregate the expression would leave generated code.
    """
    return views.select(
        hour_end_ms("ts").alias("window_end"), visitor_offset("user_id", bits).alias("bit_offset")
    ).distinct()


def uv_bitmap_build(actions: DataFrame, bits: int = OFFSET_BITS, behavior: str = PAGE_VIEW) -> DataFrame:
    """The set bits of every hour's visitor bitmap, one row per bit."""
    return view_bits(page_views(actions, behavior), bits)


def prior_bits(visitor_bits: DataFrame) -> DataFrame:
    """Stored bitmap rows as (window_end, bit_offset), each bit once.

    A key counts only when it is the canonical decimal text of a window end.
    """
    key = F.col("bitmap_key").try_cast("bigint")
    canonical = key.isNotNull() & (key.cast("string") == F.col("bitmap_key"))
    return (
        visitor_bits.where(canonical)
        .select(key.alias("window_end"), F.col("bit_offset").cast("bigint").alias("bit_offset"))
        .distinct()
    )


def merge_bits(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Union of two bit tables, each (window_end, bit_offset) once. Idempotent."""
    return stored.select("window_end", "bit_offset").union(fresh.select("window_end", "bit_offset")).distinct()


def uv_bitmap_merge(actions: DataFrame, visitor_bits: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Stored bitmaps with the bits of new page views added."""
    return merge_bits(prior_bits(visitor_bits), uv_bitmap_build(actions, behavior=behavior))


def bit_counts(bits: DataFrame) -> DataFrame:
    """Set bits per window, as the ``uv`` metric."""
    return bits.groupBy("window_end").agg(F.count(F.lit(1)).cast("bigint").alias("cnt")).select(
        F.lit("uv").alias("metric"), "window_end", "cnt"
    )


def latest_uv_counts(actions: DataFrame, visitor_bits: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Bloom-style count per window after merging new views into the stored bitmaps."""
    return bit_counts(uv_bitmap_merge(actions, visitor_bits, behavior))


def uv_bloom(actions: DataFrame, bits: int = OFFSET_BITS, behavior: str = PAGE_VIEW) -> DataFrame:
    """Distinct visitor offsets per clock hour."""
    return bit_counts(view_bits(page_views(actions, behavior), bits))


def uv_bloom_small(actions: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Bloom-style hourly visitors with a 64-bit bitmap, where collisions are common."""
    return uv_bloom(actions, bits=6, behavior=behavior)


def uv_bloom_loss(actions: DataFrame, bits: int = OFFSET_BITS, behavior: str = PAGE_VIEW) -> DataFrame:
    """Visitors lost to offset collisions per hour, against the exact count."""
    per_visitor = (
        page_views(actions, behavior).select(hour_end_ms("ts").alias("window_end"), "user_id").distinct()
    )
    offsets = per_visitor.select("window_end", visitor_offset("user_id", bits).alias("bit_offset"))
    hourly = offsets.groupBy("window_end").agg(
        F.count(F.lit(1)).cast("bigint").alias("uv"),
        F.count_distinct("bit_offset").cast("bigint").alias("uv_bloom"),
    )
    lost = F.col("uv") - F.col("uv_bloom")
    return hourly.select(
        "window_end", "uv", "uv_bloom", lost.alias("lost"), (lost / F.col("uv")).cast("double").alias("loss_ratio")
    )


def rank_within(df: DataFrame, group: str, value: str, bucket_bits: int = RANK_BUCKET_BITS) -> DataFrame:
    """Add ``rank``: the 1-based position of ``value`` within its ``group``, in value order.

    Values must be distinct within a group and non-negative. Ranks are built
    from bucket sizes: a running sum over the (bounded) buckets of a group
    gives each bucket its first rank, and a row number inside the bucket the
    rest, so no task ever sorts a whole group.
    """
    b = df.withColumn("_bucket", F.shiftright(F.col(value), bucket_bits))
    sizes = b.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_bucket").orderBy(value)
    ranked = b.withColumn("_pos", F.row_number().over(inside))
    out = ranked.join(starts, [group, "_bucket"])
    return out.withColumn("rank", (F.col("_start") + F.col("_pos")).cast("bigint")).drop("_bucket", "_start", "_pos")


def running_series(fresh_bits: DataFrame, already_set: DataFrame | None = None) -> DataFrame:
    """The rising count emitted per newly set bit: p+1 .. p+m for each window.

    ``fresh_bits`` are bits not set before; ``already_set`` holds the bits set
    earlier (p per window), or None when every window starts empty.
    """
    ranked = rank_within(fresh_bits.select("window_end", "bit_offset"), "window_end", "bit_offset")
    if already_set is None:
        cnt = F.col("rank")
    else:
        p = already_set.groupBy("window_end").agg(F.count(F.lit(1)).alias("_p"))
        ranked = ranked.join(p, "window_end", "left")
        cnt = F.coalesce(F.col("_p"), F.lit(0)) + F.col("rank")
    return ranked.select(F.lit("uv").alias("metric"), "window_end", cnt.cast("bigint").alias("cnt"))


def uv_bloom_running(actions: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """One row per newly set bit per hour, so an hour emits 1, 2, ..., n.

    The bit table feeds both the bucket sizes and the ranks, so it is
    materialized once instead of being recomputed from the views.
    """
    return running_series(materialize(uv_bitmap_build(actions, behavior=behavior)))


def unset_bits(candidate_bits: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidate bits not yet set in the stored bitmaps (anti join on window and offset)."""
    return candidate_bits.join(stored, ["window_end", "bit_offset"], "left_anti")


def bitmap_buckets(bits: DataFrame) -> DataFrame:
    """Pack a bit table into 32768-bit bitmaps: (window_end, bucket, bitmap)."""
    return bits.groupBy("window_end", F.bitmap_bucket_number("bit_offset").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit_offset")).alias("bitmap")
    )


def bucket_counts(buckets: DataFrame) -> DataFrame:
    """Set bits per window from packed bitmaps."""
    return buckets.groupBy("window_end").agg(F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("cnt")).select(
        F.lit("uv").alias("metric"), "window_end", "cnt"
    )
