"""Page views of the action table, the input of every view-based job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicklens.functions import PAGE_VIEW, event_time, is_view


def page_views(actions: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Rows whose behaviour is exactly ``behavior``; the filter reaches the Parquet scan."""
    return actions.where(is_view("behavior", behavior))


def view_events(actions: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Page views with their event time, repeats kept, ready for windowing."""
    return page_views(actions, behavior).select(
        "user_id", "item_id", "category_id", "ts", event_time("ts").alias("event_time")
    )
