"""Visits: a visitor's actions cut where nothing happens for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import PAGE_VIEW, PURCHASE, pane_index

SESSION_GAP_SECONDS = 1800


def visitor_sessions(actions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session; a pause of ``gap_seconds`` or more between two actions starts a new one.

    Actions of one visitor in one epoch-aligned pane of ``gap_seconds`` always
    belong together, so panes are chained instead of actions: the window
    function sees one row per visitor and pane that has actions, however many
    they are. The distinct items of a session are counted from one row per
    visitor, pane and item. So a very active visitor's actions are spread over
    panes and items and never meet in one task.
    """
    pane = pane_index("ts", gap_seconds).alias("pane")

    def total(behavior: str) -> F.Column:
        return F.count(F.when(F.col("behavior") == behavior, 1))

    panes = actions.groupBy("user_id", pane).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("pane")
    pause = F.col("first") - F.lag("last").over(in_order)
    starts = panes.withColumn("opens", F.when(pause.isNull() | (pause >= gap_seconds), F.col("first")))
    sessions = starts.select("user_id", "pane", F.last("opens", ignorenulls=True).over(in_order).alias("start_ts"))

    items = actions.groupBy("user_id", pane, "item_id").agg(
        F.max("ts").alias("last"), F.count(F.lit(1)).alias("actions"), total(PAGE_VIEW).alias("views"), total(PURCHASE).alias("buys")
    )
    per_item = items.join(sessions, ["user_id", "pane"]).groupBy("user_id", "start_ts", "item_id").agg(
        F.max("last").alias("last"), *[F.sum(c).alias(c) for c in ("actions", "views", "buys")]
    )
    return per_item.groupBy("user_id", "start_ts").agg(
        F.max("last").alias("end_ts"), *[F.sum(c).alias(c) for c in ("actions", "views", "buys")], F.count(F.lit(1)).alias("items")
    ).select("user_id", "start_ts", "end_ts", "actions", "views", "buys", "items")
