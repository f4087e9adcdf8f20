"""Hourly traffic kept up to date by daily runs over the message topic.

Each run takes the messages published on one UTC day and adds their views to
what earlier runs stored. Folders under the job's own:

* ``visits/run_day=<date>/day=<n>/`` - views per hour and visitor that the run
  brought, by day of the hour (whole days since the epoch);
* ``revisions/run_day=<date>/`` - the hours that the run changed, with their totals;
* ``counts/day=<n>/`` - the current totals of every hour;
* ``quarantine/run_day=<date>/`` - invalid messages;
* ``finished/run_day=<date>/`` - written last; a run without it starts over.

A run reads only what runs of earlier days stored and replaces its own folders,
so repeating it, also after a stop, gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions import DAY_SECONDS, day_of, hour_end_ms
from clicklens.operators.views import page_views
from clicklens.sinks.files import read_or_empty, upsert_partitions, write_table
from clicklens.sources.topic import dedup_records, rejected_records, topic_actions

VISITS = "window_end long, user_id long, views long, run_day date, day long"
REVISIONS = "window_end long, new_views long, pv long, uv long, run_day date"
COUNTS = "window_end long, pv long, uv long, day long"


def _day() -> Column:
    return F.expr(f"window_end div {DAY_SECONDS * 1000}")


def _published(day: dt.date) -> Column:
    """Messages of one UTC day, as a range of times that reaches the scan."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return (F.col("publish_ts") >= F.lit(start)) & (F.col("publish_ts") < F.lit(start + dt.timedelta(days=1)))


def revise_day(spark: SparkSession, records: DataFrame, day: dt.date, out_dir: str) -> None:
    """Add the views published on ``day`` to those of earlier days and store what changed."""
    run = f"run_day={day}"
    messages = dedup_records(records.where(_published(day)))
    write_table(rejected_records(messages, deduplicate=False), f"{out_dir}/quarantine/{run}")
    views = page_views(topic_actions(messages, deduplicate=False)).groupBy(hour_end_ms("ts").alias("window_end"), "user_id").agg(F.count(F.lit(1)).alias("views"))
    write_table(views.withColumn("day", _day()), f"{out_dir}/visits/{run}", ["day"])

    visits = read_or_empty(spark, f"{out_dir}/visits", VISITS).where(F.col("run_day") <= F.lit(day))
    own = F.col("run_day") == F.lit(day)
    # One number for each day with new views; as literals they select partitions before the scan.
    touched = [r[0] for r in visits.where(own).select("day").distinct().collect()]
    hours = visits.where(F.col("day").isin(touched)).groupBy("window_end", "user_id").agg(
        F.sum(F.when(own, F.col("views")).otherwise(0)).alias("new_views"), F.sum("views").alias("pv")
    ).groupBy("window_end").agg(F.sum("new_views").alias("new_views"), F.sum("pv").alias("pv"), F.count(F.lit(1)).alias("uv"))
    write_table(hours.where("new_views > 0"), f"{out_dir}/revisions/{run}")
    write_table(spark.range(1), f"{out_dir}/finished/{run}")


def _refresh_counts(spark: SparkSession, out_dir: str, since: dt.date) -> None:
    """Replace the current totals of all days that runs from ``since`` on have changed."""
    revisions = read_or_empty(spark, f"{out_dir}/revisions", REVISIONS).withColumn("day", _day())
    touched = [r[0] for r in revisions.where(F.col("run_day") >= F.lit(since)).select("day").distinct().collect()]
    last = Window.partitionBy("window_end").orderBy(F.desc("run_day"))
    current = revisions.where(F.col("day").isin(touched)).withColumn("turn", F.row_number().over(last)).where("turn = 1")
    upsert_partitions(current.select("window_end", "pv", "uv", "day"), f"{out_dir}/counts", ["day"])


def traffic_revisions_job(spark: SparkSession, records: DataFrame, out_dir: str, again_from: dt.date | None = None) -> DataFrame:
    """Run every publish day that is not finished yet, in order, and return all revisions so far.

    With ``again_from``, runs from that day on are repeated, for messages that
    were landed after their day was finished. Returns run_day, window_end,
    new_views, pv and uv: one row per run and hour that it brought views to.
    """
    finished = {r[0] for r in read_or_empty(spark, f"{out_dir}/finished", "id long, run_day date").select("run_day").distinct().collect()}
    days = sorted(r[0] for r in records.select(day_of(F.unix_seconds("publish_ts"))).distinct().collect())
    # Totals build on all earlier runs, so nothing before the first open day is repeated and all after it is.
    first = min((d for d in days if d not in finished or (again_from and d >= again_from)), default=None)
    for day in [d for d in days if first and d >= first]:
        revise_day(spark, records, day, out_dir)
    if first:
        _refresh_counts(spark, out_dir, first)
    return read_or_empty(spark, f"{out_dir}/revisions", REVISIONS).select("run_day", "window_end", "new_views", "pv", "uv")


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Views and visitors of every hour as of the last run."""
    return read_or_empty(spark, f"{out_dir}/counts", COUNTS).select("window_end", "pv", "uv")
