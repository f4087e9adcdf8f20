"""Who the visitors are: those who come back, and those who browse like crawlers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import CART, FAVOURITE, PURCHASE, day_of, is_view
from clicklens.operators.views import page_views


def visitor_retention(actions: DataFrame) -> DataFrame:
    """Per day of first view and days later: visitors of that cohort who view again, and their share.

    Views are reduced to one row per visitor and day, so what is sorted per
    visitor is at most the number of days.
    """
    days = page_views(actions).select("user_id", day_of("ts").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id")).alias("cohort_day")
    seen = days.select(first, "day").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return seen.withColumn("cohort_size", size).select("cohort_day", "days_later", "cohort_size", "visitors", (F.col("visitors") / F.col("cohort_size")).alias("retention"))


def crawlers(actions: DataFrame, times_mean: int = 20) -> DataFrame:
    """Visitors who in one UTC day have over ``times_mean`` times its mean views and put nothing in cart, favourites or basket.

    Returns day, user_id, views, distinct items and share of the day's views.
    """
    day = day_of("ts").alias("day")
    views = F.count(F.when(is_view(), 1)).alias("views")
    acts = F.count(F.when(F.col("behavior").isin(CART, FAVOURITE, PURCHASE), 1)).alias("acts")
    visitors = actions.groupBy(day, "user_id").agg(views, acts).where("views > 0")
    totals = visitors.groupBy("day").agg(F.sum("views").alias("all_views"), F.count(F.lit(1)).alias("visitors"))
    found = visitors.where("acts = 0").join(totals, "day").where(F.col("views") * F.col("visitors") > times_mean * F.col("all_views"))
    # Few visitors are crawlers, so only their views are searched for distinct items.
    seen = page_views(actions).select(day, "user_id", "item_id").join(found.select("day", "user_id"), ["day", "user_id"], "left_semi").distinct()
    items = seen.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("items"))
    return found.join(items, ["day", "user_id"]).select("day", "user_id", "views", "items", (F.col("views") / F.col("all_views")).alias("share"))
