"""Hot items through Spark SQL.

Two forms: ranking in SQL over a registered view of per-item window counts
built with the DataFrame API, and one SQL statement that filters, windows,
counts and ranks. Both are planned by Catalyst into the same shape as the
DataFrame job: pane counts, their running sums, a bound per window, then the rank.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from clicklens.functions import PAGE_VIEW, SLIDING_SIZE_SECONDS, SLIDING_SLIDE_SECONDS, panes_per_window
from clicklens.operators.hot_items import item_window_counts

ACTIONS_VIEW = "shop_actions"
COUNTS_VIEW = "item_window_counts"


def _sql(name: str) -> str:
    return resources.files("clicklens.plans").joinpath(name).read_text()


def _name(view: str) -> str:
    if not view.replace("_", "").isalnum():
        raise ValueError(f"not a plain view name: {view!r}")
    return view


def register_actions(actions: DataFrame, view: str = ACTIONS_VIEW) -> str:
    actions.createOrReplaceTempView(_name(view))
    return view


def register_item_counts(actions: DataFrame, view: str = COUNTS_VIEW) -> str:
    item_window_counts(actions).createOrReplaceTempView(_name(view))
    return view


def hot_items_view_sql(spark: SparkSession, counts_view: str = COUNTS_VIEW, n: int = 5) -> DataFrame:
    """Top ``n`` items per window, ranked in SQL over the registered counts view."""
    text = _sql("hot_items_ranked_over_counts_view.sql").format(counts_view=_name(counts_view), n=int(n))
    return spark.sql(text)


def hot_items_sql(
    spark: SparkSession,
    actions_view: str = ACTIONS_VIEW,
    n: int = 5,
    size_seconds: int = SLIDING_SIZE_SECONDS,
    slide_seconds: int = SLIDING_SLIDE_SECONDS,
    behavior: str = PAGE_VIEW,
) -> DataFrame:
    """Top ``n`` items per sliding window from one SQL statement over the actions view.

    Columns come in the order item_id, cnt, window_end, row_num.
    """
    panes = panes_per_window(size_seconds, slide_seconds)
    text = _sql("hot_items_one_statement.sql").format(
        actions_view=_name(actions_view),
        slide=int(slide_seconds),
        slide_ms=int(slide_seconds) * 1000,
        panes=panes,
        n=int(n),
    )
    return spark.sql(text, args={"behavior": behavior})
