"""How long after its hour a view still arrives from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import hour_end_ms
from clicklens.operators.quantiles import least_covering
from clicklens.operators.views import page_views
from clicklens.session import materialize


def view_arrival_delay(messages: DataFrame, percent: int = 99, bucket_ms: int = 60_000) -> DataFrame:
    """Per clock hour: views, late ones, and how long to wait for ``percent`` % and for all of them.

    ``messages`` are typed actions with ``publish_ts``. A view's wait is the time from the end
    of its hour to its publication in whole milliseconds, rounded up; none if it came before the end.
    Equal waits are counted first, so hours of many views are cheap.
    """
    late_us = F.unix_micros("publish_ts") - F.col("window_end") * 1000
    wait = F.greatest(F.lit(0), F.call_function("div", late_us + 999, F.lit(1000))).alias("wait")
    hours = page_views(messages).select(hour_end_ms("ts").alias("window_end"), "publish_ts")
    waits = materialize(hours.groupBy("window_end", wait).agg(F.count(F.lit(1)).alias("n")))
    totals = waits.groupBy("window_end").agg(
        F.sum("n").alias("views"), F.sum(F.when(F.col("wait") > 0, F.col("n")).otherwise(0)).alias("late_views"), F.max("wait").alias("wait_all_ms")
    )
    share = f"wait_{percent}_ms"
    return totals.join(least_covering(waits, "window_end", "wait", percent, bucket_ms, share), "window_end").select("window_end", "views", "late_views", share, "wait_all_ms")
