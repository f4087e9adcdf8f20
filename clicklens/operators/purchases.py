"""What visitors buy: items bought together, recommendations, and views that lead to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import PAGE_VIEW, PURCHASE, is_view
from clicklens.operators.quantiles import least_covering
from clicklens.operators.ranking import top_n
from clicklens.session import materialize

#: Items of one buyer that are paired with all of that buyer's items in one task.
ITEMS_PER_SHARE = 1000


def purchased_items(actions: DataFrame, behavior: str = PURCHASE) -> DataFrame:
    """Each pair of a visitor and an item they bought, once."""
    return actions.where(is_view("behavior", behavior)).select("user_id", "item_id").distinct()


def _bought_together(purchases: DataFrame, items_per_share: int) -> DataFrame:
    """Buyers per unordered pair of items, as (item_id, other_item_id) with the smaller id first.

    The items of a visitor with many are dealt into shares. Each share meets
    all of the visitor's items in a task of its own, so one buyer's pairs are
    spread out, and they are counted where they arise, before the shuffle.
    """
    many = purchases.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > items_per_share)
    shares = many.select("user_id", F.ceil(F.col("n") / items_per_share).alias("shares"))
    known = purchases.join(shares, "user_id", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    one = known.select("user_id", "item_id", F.pmod(F.xxhash64("item_id"), "shares").alias("share"))
    other = known.select("user_id", F.col("item_id").alias("other_item_id"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    pairs = one.join(other, ["user_id", "share"]).where(F.col("item_id") < F.col("other_item_id"))
    return pairs.groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("buyers"))


def _companions(purchases: DataFrame, n: int, items_per_share: int) -> DataFrame:
    """Per item, the ``n`` other items that most of its buyers bought: item_id, row_num, other_item_id, buyers."""
    pairs = _bought_together(purchases, items_per_share)
    ends = F.array(F.struct("item_id", "other_item_id"), F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))
    both_ways = pairs.select(F.explode(ends).alias("pair"), "buyers").select("pair.*", "buyers")
    return top_n(both_ways, [F.desc("buyers"), F.asc("other_item_id")], n, partition="item_id")


def also_bought_items(actions: DataFrame, n: int = 5, items_per_share: int = ITEMS_PER_SHARE) -> DataFrame:
    """For each item sold, the ``n`` others that most of its buyers also bought, and the share of its buyers.

    Ties go to the smaller id. Every buyer and item counts, however many they are.
    """
    purchases = materialize(purchased_items(actions))
    buyers = purchases.groupBy("item_id").agg(F.count(F.lit(1)).alias("all_buyers"))
    found = _companions(purchases, n, items_per_share).join(buyers, "item_id")
    return found.select("item_id", "row_num", "other_item_id", "buyers", (F.col("buyers") / F.col("all_buyers")).alias("share"))


def visitor_recommendations(actions: DataFrame, n: int = 5, companions: int = 5, items_per_share: int = ITEMS_PER_SHARE) -> DataFrame:
    """For each buyer, ``n`` items that they haven't bought, going by the companions of those they have.

    A candidate scores the buyers that it shares with each of the visitor's items that list it.
    """
    purchases = materialize(purchased_items(actions))
    lists = _companions(purchases, companions, items_per_share)
    offered = purchases.join(lists, "item_id").groupBy("user_id", F.col("other_item_id").alias("item_id")).agg(F.sum("buyers").alias("score"))
    new = offered.join(purchases, ["user_id", "item_id"], "left_anti")
    return top_n(new, [F.desc("score"), F.asc("item_id")], n, partition="user_id").select("user_id", "row_num", "item_id", "score")


def purchase_delays(actions: DataFrame) -> DataFrame:
    """Per viewer and item, the seconds from their first view to their next purchase, null if there is none: (item_id, delay).

    A visitor's actions on an item are shuffled and sorted once, which needs no
    hash table or join of all pairs.
    """
    steps = actions.where(F.col("behavior").isin(PAGE_VIEW, PURCHASE)).select("user_id", "item_id", "ts", is_view().alias("view"))
    by_time = Window.partitionBy("user_id", "item_id").orderBy("ts")
    all_steps = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    viewed = F.min(F.when(F.col("view"), F.col("ts"))).over(all_steps).alias("viewed")
    known = steps.select("user_id", "item_id", "ts", "view", viewed, F.row_number().over(by_time).alias("step"))
    bought = F.min(F.when(~F.col("view") & (F.col("ts") >= F.col("viewed")), F.col("ts"))).over(all_steps)
    viewers = known.select("item_id", "viewed", "step", (bought - F.col("viewed")).alias("delay"))
    return viewers.where("step = 1 and viewed is not null").select("item_id", "delay")


def item_conversion(actions: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per item viewed: its viewers, those who buy it after their first view, their share and median delay.

    Items add up counts of equal delays, so a hot item is cheap.
    """
    delays = materialize(purchase_delays(actions).groupBy("item_id", "delay").agg(F.count(F.lit(1)).alias("n")))
    totals = delays.groupBy("item_id").agg(F.sum("n").alias("viewers"), F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0)).alias("buyers"))
    medians = least_covering(delays.where("delay is not null"), "item_id", "delay", 50, bucket_seconds, "median_delay")
    return totals.join(medians, "item_id", "left").select("item_id", "viewers", "buyers", (F.col("buyers") / F.col("viewers")).alias("conversion"), "median_delay")
