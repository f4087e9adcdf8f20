"""End-to-end batch jobs: read, parse, quarantine, compute, write.

Every job writes its results under an output folder it is given and returns
the written table read back, so callers see exactly what was stored.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions import CART, FAVOURITE, PAGE_VIEW, PURCHASE, day_of, event_time, hour_end_ms, visitor_offset
from clicklens.operators import bloom, hot_items, purchases, sessions, traffic, visitors
from clicklens.operators.ranking import leaderboard_report
from clicklens.operators.views import page_views
from clicklens.plans import sql as sqlplans
from clicklens.session import materialize
from clicklens.sinks.bitmap_store import BitmapStore
from clicklens.sinks.files import upsert_partitions, write_table
from clicklens.sinks.topic import topic_messages, write_outbox
from clicklens.sources.log_lines import FIELDS, rejected_lines, strict_actions, valid_actions
from clicklens.sources.topic import topic_actions


# Which load of a log file counts: the one with the highest number.
LOADS = "file_name string, load string, number long"


def _quarantine(lines: DataFrame, out_dir: str) -> None:
    write_table(rejected_lines(lines), f"{out_dir}/quarantine")


def strict_log_load(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Load every line as a typed action; any invalid line fails the load.

    The check runs inside the write, so a failure aborts the job before the
    output is committed and nothing is written.
    """
    path = f"{out_dir}/actions"
    write_table(strict_actions(lines), path)
    return spark.read.parquet(path)


def hot_items_report_job(spark: SparkSession, lines: DataFrame, out_dir: str, n: int = 5) -> DataFrame:
    """Text log -> typed views -> views per item per sliding hour -> one leaderboard per window."""
    _quarantine(lines, out_dir)
    actions = valid_actions(lines)
    reports = leaderboard_report(hot_items.hot_items_top_n(actions, n))
    path = f"{out_dir}/reports"
    write_table(reports, path)
    return spark.read.parquet(path)


def hot_items_sql_job(spark: SparkSession, actions: DataFrame, out_dir: str, n: int = 5) -> DataFrame:
    """Actions and per-item window counts as SQL views, ranked in SQL, top ``n`` written out."""
    sqlplans.register_actions(actions)
    view = sqlplans.register_item_counts(spark.table(sqlplans.ACTIONS_VIEW))
    path = f"{out_dir}/ranking"
    write_table(sqlplans.hot_items_view_sql(spark, view, n), path)
    return spark.read.parquet(path)


def hot_items_all_sql_job(spark: SparkSession, actions: DataFrame, out_dir: str, n: int = 5) -> DataFrame:
    """One SQL statement filters, windows, counts and ranks; the top ``n`` are written out."""
    view = sqlplans.register_actions(actions)
    path = f"{out_dir}/ranking"
    write_table(sqlplans.hot_items_sql(spark, view, n), path)
    return spark.read.parquet(path)


def page_view_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Text log -> salted partial counts per hour -> one total per hour, written out."""
    _quarantine(lines, out_dir)
    totals = traffic.salted_total(traffic.pv_salted_partials(valid_actions(lines)))
    path = f"{out_dir}/pv"
    write_table(totals, path)
    return spark.read.parquet(path)


def unique_visitor_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Text log -> exact distinct viewing visitors per hour, written out."""
    _quarantine(lines, out_dir)
    path = f"{out_dir}/uv"
    write_table(traffic.uv_exact(valid_actions(lines)), path)
    return spark.read.parquet(path)


def seed_store(store: BitmapStore, visitor_bits: DataFrame) -> None:
    """Start an empty store from a table of (bitmap_key, bit_offset) rows."""
    seeded = bloom.prior_bits(visitor_bits)
    store.add_bits(seeded, load="seed")
    store.refresh_counts()


def bloom_load(spark: SparkSession, store: BitmapStore, actions: DataFrame, out_dir: str) -> DataFrame:
    """Merge the views of ``actions`` into the store and return the emitted rising counts.

    The unset bits are computed once, against only the stored windows that the
    views touch. The series p+1 .. p+m is written before the bits are stored,
    so a load that breaks off in between emits its counts when it runs again.
    Loading the same views after that adds no bits and emits nothing.
    """
    candidates = materialize(bloom.view_bits(page_views(actions)))
    fresh = materialize(bloom.unset_bits(candidates, store.bits(candidates)))
    path = f"{out_dir}/series"
    write_table(bloom.running_series(fresh, store.bits(fresh)), path)
    store.add_bits(fresh)
    store.refresh_counts(fresh)
    return spark.read.parquet(path)


def uv_bloom_job(
    spark: SparkSession, lines: DataFrame, store: BitmapStore, out_dir: str
) -> DataFrame:
    """Text log -> viewers' bits tested against the stored bitmaps -> a rising count per new visitor."""
    _quarantine(lines, out_dir)
    return bloom_load(spark, store, valid_actions(lines), out_dir)


def file_by_file_load(
    spark: SparkSession, lines: DataFrame, store: BitmapStore, out_dir: str
) -> DataFrame:
    """Load the log files in name order into the store, reporting new bits per file and window.

    Each bit belongs to the first file (lowest name) whose views set it,
    unless the store already holds it; that is what loading the files one by
    one, each updating the state, would report, computed in one pass. The
    new bits are staged once and appended to the store with the file that set
    them, so the store can show its state after each file; reloading a file
    finds its bits set and adds nothing.
    """
    views = page_views(valid_actions(lines)).select(
        "file_name",
        hour_end_ms("ts").alias("window_end"),
        visitor_offset("user_id").alias("bit_offset"),
    )
    first = materialize(views.groupBy("window_end", "bit_offset").agg(F.min("file_name").alias("file_name")))
    staged = f"{out_dir}/new_bits_by_file"
    write_table(bloom.unset_bits(first, store.bits(first)), staged)
    fresh = spark.read.parquet(staged)
    report = fresh.groupBy("file_name", "window_end").agg(F.count(F.lit(1)).cast("bigint").alias("new_bits"))
    path = f"{out_dir}/new_bits"
    write_table(report, path)
    store.add_bits(fresh)
    store.refresh_counts(fresh)
    return spark.read.parquet(path)


def topic_publish_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Every raw line as one keyless ``hotitems`` message, whose headers hold its place in its file."""
    return topic_publish_ordered_job(spark, lines, out_dir).select("topic", "key", "value")


def topic_publish_ordered_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Every raw line as one ``hotitems`` message with its file and line number as headers.

    Grouped by the first header and sorted by the second as a number, the
    messages give back every file, whatever order they were sent in.
    """
    path = f"{out_dir}/outbox"
    write_outbox(topic_messages(lines), path)
    return spark.read.parquet(path).select("topic", "key", "value", "headers")


def log_ingest_job(spark: SparkSession, lines: DataFrame, table_dir: str, quarantine_dir: str, files: list[str] | None = None) -> DataFrame:
    """Land log files as a typed table partitioned by event date, quarantining bad lines.

    Every load adds its rows under an id of its own and then records that id
    for each of its files. Readers take a file's rows from its last recorded
    load, so a reload replaces all of them, whatever their dates, and a load
    that broke off leaves nothing behind. ``files`` names the files of the
    load where some may have no line left; else they are those of ``lines``.
    """
    load, loads_dir = uuid.uuid4().hex, f"{table_dir}-loads"
    typed = valid_actions(lines).withColumns({"event_time": event_time("ts"), "event_date": day_of("ts"), "load": F.lit(load)})
    typed.write.mode("append").partitionBy("event_date").parquet(table_dir)
    rejected_lines(lines).withColumn("load", F.lit(load)).write.mode("append").parquet(quarantine_dir)
    spark.createDataFrame([], LOADS).write.mode("append").parquet(loads_dir)
    number = (spark.read.schema(LOADS).parquet(loads_dir).agg(F.max("number")).first()[0] or 0) + 1
    names = lines.select("file_name").distinct() if files is None else spark.createDataFrame([(f,) for f in files], "file_name string")
    names.select("file_name", F.lit(load).alias("load"), F.lit(number).cast("long").alias("number")).write.mode("append").parquet(loads_dir)
    return current_rows(spark, table_dir, loads_dir).select(
        "file_name", "line_no", "user_id", "item_id", "category_id", "behavior", "ts", "event_time"
    )


def current_rows(spark: SparkSession, rows_dir: str, loads_dir: str) -> DataFrame:
    """The rows of each file's last recorded load, from the typed table or the quarantine."""
    loads = spark.read.schema(LOADS).parquet(loads_dir)
    last = loads.groupBy("file_name").agg(F.max_by("load", "number").alias("load"))
    return spark.read.parquet(rows_dir).join(last, ["file_name", "load"], "left_semi")


def visitor_sessions_job(spark: SparkSession, actions: DataFrame, out_dir: str) -> DataFrame:
    """Actions -> visits separated by half an hour without any -> session table."""
    path = f"{out_dir}/sessions"
    write_table(sessions.visitor_sessions(actions), path)
    return spark.read.parquet(path)


def visitor_recommendations_job(spark: SparkSession, actions: DataFrame, out_dir: str) -> DataFrame:
    """Purchases -> items bought together -> five new items for each buyer, written out."""
    path = f"{out_dir}/recommendations"
    write_table(purchases.visitor_recommendations(actions), path)
    return spark.read.parquet(path)


def actions_by_source(sources: dict[str, DataFrame]) -> DataFrame:
    """Each distinct action of all sources once, with a column ``in_<name>`` for every source: whether it has the action.

    Few actions repeat within a source, so rows are sorted after one shuffle,
    which takes less memory than hash tables of them on both of its sides.
    """
    marked = [df.select(*FIELDS, *[F.lit(name == s).alias(f"in_{s}") for s in sources]) for name, df in sources.items()]
    same = Window.partitionBy(*FIELDS).orderBy(*[f"in_{s}" for s in sources])
    so_far = same.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has = [F.max(f"in_{s}").over(so_far).alias(f"in_{s}") for s in sources]
    rows = reduce(DataFrame.unionByName, marked).select(*FIELDS, *has, F.lead(F.lit(1)).over(same).alias("more"))
    # The last row of an action has seen all of its sources.
    return rows.where("more is null").drop("more")


def source_reconciliation_job(spark: SparkSession, actions: DataFrame, lines: DataFrame, records: DataFrame, out_dir: str) -> DataFrame:
    """Compare the action table with the log and the topic; write the actions that the table lost.

    An action is a distinct set of its five fields, in which null equals null.
    ``compared`` keeps each with the sources that have it, and ``lost`` those
    that the table lacks, with the columns of the table, so that they can be
    appended to it. Returns the distinct actions per hour and source.
    """
    # Copies of a message are equal actions, so they need no step of their own.
    sources = {"table": actions, "log": valid_actions(lines, keep=()), "topic": topic_actions(records, deduplicate=False)}
    write_table(actions_by_source(sources), f"{out_dir}/compared")
    compared = spark.read.parquet(f"{out_dir}/compared")
    write_table(compared.where("not in_table").select(*FIELDS), f"{out_dir}/lost")
    return compared.groupBy(hour_end_ms("ts").alias("window_end")).agg(
        *[F.count(F.when(F.col(f"in_{s}"), 1)).alias(f"{s}_actions") for s in sources], F.count(F.when(~F.col("in_table"), 1)).alias("lost")
    )


def clean_actions_job(spark: SparkSession, actions: DataFrame, out_dir: str) -> DataFrame:
    """Write each known action once with its item's usual category; set rows of unknown behaviour aside unchanged.

    An item's category is the one that most of all its rows carry, the smallest
    if several do. Categories are counted before the join, so a hot item sends
    one row a category and task.
    """
    known = F.coalesce(F.col("behavior").isin(PAGE_VIEW, CART, FAVOURITE, PURCHASE), F.lit(False))
    write_table(actions.where(~known), f"{out_dir}/quarantine")
    counted = actions.where("category_id is not null").groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    usual = counted.groupBy("item_id").agg(F.min(F.struct(-F.col("n"), "category_id"))["category_id"].alias("category_id"))
    once = actions.where(known).select("user_id", "item_id", "behavior", "ts").distinct()
    path = f"{out_dir}/actions"
    write_table(once.join(usual, "item_id", "left").select(*FIELDS), path)
    return spark.read.parquet(path)


def crawler_filter_job(spark: SparkSession, actions: DataFrame, out_dir: str) -> DataFrame:
    """Find each day's crawlers and write the page views without theirs, one partition a day.

    A rerun over some days replaces the views of those days alone. No day is
    left out: its visitors can't all have many times the mean.
    """
    found = materialize(visitors.crawlers(actions))
    views = page_views(actions).withColumn("day", day_of("ts"))
    people = views.join(found.select("day", "user_id"), ["day", "user_id"], "left_anti")
    upsert_partitions(people.hint("rebalance", F.col("day")), f"{out_dir}/views", ["day"])
    return found
