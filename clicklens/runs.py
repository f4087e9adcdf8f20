"""Every job as a function of (spark, tables_dir).

``tables_dir`` is a folder holding the input tables as
``<name>.parquet``: shop_actions, log_lines, topic_records and
visitor_bits. Jobs that write (sinks, state stores, streams) write into a
fresh folder of their own under the session's ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import approx, arrival, bloom, hot_items, purchases, quality, traffic, views, visitors
from clicklens.plans import jobs, revisions
from clicklens.plans import sql as sqlplans
from clicklens.session import materialize, new_run_dir
from clicklens.sinks.bitmap_store import BitmapStore
from clicklens.sinks.files import upsert_partitions, write_table
from clicklens.sources import log_lines as logs
from clicklens.sources import tables, topic
from clicklens.streaming import jobs as sjobs


def _actions(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_shop_actions(spark, d)


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_log_lines(spark, d)


def _records(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_topic_records(spark, d)


def _bits(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_visitor_bits(spark, d)


def _seeded_store(spark: SparkSession, d: str, job: str) -> tuple[BitmapStore, str]:
    run = new_run_dir(spark, job)
    store = BitmapStore(spark, f"{run}/state")
    jobs.seed_store(store, _bits(spark, d))
    return store, run


# Views and windowed counts


def view_events(spark: SparkSession, d: str) -> DataFrame:
    """Page views of the action table with their event time."""
    return views.view_events(_actions(spark, d))


def item_window_counts(spark: SparkSession, d: str) -> DataFrame:
    """Views per item for every one-hour window sliding by five minutes."""
    return hot_items.item_window_counts(_actions(spark, d))


def hot_items_top_n(spark: SparkSession, d: str) -> DataFrame:
    """The five most viewed items of every sliding hour, ranked."""
    return hot_items.hot_items_top_n(_actions(spark, d))


def hot_items_hourly_top_n(spark: SparkSession, d: str) -> DataFrame:
    """The five most viewed items of every clock hour, ranked."""
    return hot_items.hot_items_hourly_top_n(_actions(spark, d))


def hot_categories_top_n(spark: SparkSession, d: str) -> DataFrame:
    """The five most viewed categories of every sliding hour, ranked."""
    return hot_items.hot_categories_top_n(_actions(spark, d))


def item_window_visitors(spark: SparkSession, d: str) -> DataFrame:
    """Views and distinct viewers per item per sliding hour."""
    return hot_items.item_window_visitors(_actions(spark, d))


def hot_items_by_visitors(spark: SparkSession, d: str) -> DataFrame:
    """The five items with most distinct viewers per sliding hour, so one crawler counts once."""
    return hot_items.hot_items_by_visitors(_actions(spark, d))


def hot_items_report(spark: SparkSession, d: str) -> DataFrame:
    """One printable leaderboard text per sliding hour."""
    return hot_items.hot_items_report(_actions(spark, d))


def hot_items_view_sql(spark: SparkSession, d: str) -> DataFrame:
    """Top five per sliding hour, ranked in SQL over a registered view of window counts."""
    sqlplans.register_actions(_actions(spark, d))
    view = sqlplans.register_item_counts(spark.table(sqlplans.ACTIONS_VIEW))
    return sqlplans.hot_items_view_sql(spark, view)


def hot_items_sql(spark: SparkSession, d: str) -> DataFrame:
    """Top five per sliding hour from one SQL statement over the registered actions."""
    view = sqlplans.register_actions(_actions(spark, d))
    return sqlplans.hot_items_sql(spark, view)


# Traffic


def pv_hourly(spark: SparkSession, d: str) -> DataFrame:
    """Page views per clock hour under one metric key."""
    return traffic.pv_hourly(_actions(spark, d))


def pv_salted_partials(spark: SparkSession, d: str) -> DataFrame:
    """Partial hourly page views under up to ten salt keys."""
    return traffic.pv_salted_partials(_actions(spark, d))


def pv_running_total(spark: SparkSession, d: str) -> DataFrame:
    """Running hourly page-view totals, one per salted partial."""
    return traffic.pv_running_total(_actions(spark, d))


def pv_salted_total(spark: SparkSession, d: str) -> DataFrame:
    """Hourly page views summed from salted partials."""
    return traffic.pv_salted_total(_actions(spark, d))


def uv_exact(spark: SparkSession, d: str) -> DataFrame:
    """Exact distinct viewing visitors per clock hour."""
    return traffic.uv_exact(_actions(spark, d))


def behavior_counts_hourly(spark: SparkSession, d: str) -> DataFrame:
    """Actions per stored behaviour value per clock hour, dirty values included."""
    return traffic.behavior_counts_hourly(_actions(spark, d))


def daily_pv_uv(spark: SparkSession, d: str) -> DataFrame:
    """Page views and exact unique visitors per UTC day."""
    return traffic.daily_pv_uv(_actions(spark, d))


def category_hourly_views(spark: SparkSession, d: str) -> DataFrame:
    """Views and distinct viewers per category per clock hour."""
    return traffic.category_hourly_views(_actions(spark, d))


def hourly_traffic_summary(spark: SparkSession, d: str) -> DataFrame:
    """One dashboard row per hour: views, exact and Bloom-style visitors, views per visitor."""
    return traffic.hourly_traffic_summary(_actions(spark, d))


# Approximate counts


def uv_hourly_approx(spark: SparkSession, d: str) -> DataFrame:
    """Estimated unique visitors per clock hour from HyperLogLog sketches."""
    return approx.uv_hourly_approx(_actions(spark, d))


def uv_daily_approx(spark: SparkSession, d: str) -> DataFrame:
    """Estimated unique visitors per UTC day and over the whole span, from merged hourly sketches."""
    return approx.uv_daily_approx(_actions(spark, d))


def item_visitors_approx(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct viewers per item per clock hour."""
    return approx.item_visitors_approx(_actions(spark, d))


# Bloom-style visitors


def visitor_offsets(spark: SparkSession, d: str) -> DataFrame:
    """The Bloom-bitmap offset of every visitor."""
    return bloom.visitor_offsets(_actions(spark, d))


def uv_bloom(spark: SparkSession, d: str) -> DataFrame:
    """Hourly visitors as distinct bits of a one-hash 2^29-bit bitmap."""
    return bloom.uv_bloom(_actions(spark, d))


def uv_bloom_small(spark: SparkSession, d: str) -> DataFrame:
    """Hourly Bloom-style visitors with a 64-bit bitmap, where collisions are common."""
    return bloom.uv_bloom_small(_actions(spark, d))


def uv_bloom_loss(spark: SparkSession, d: str) -> DataFrame:
    """Visitors lost to bitmap collisions per hour, against the exact count."""
    return bloom.uv_bloom_loss(_actions(spark, d))


def uv_bloom_running(spark: SparkSession, d: str) -> DataFrame:
    """The rising Bloom-style count 1, 2, ..., n of every hour, one row per newly set bit."""
    return bloom.uv_bloom_running(_actions(spark, d))


def uv_bitmap_build(spark: SparkSession, d: str) -> DataFrame:
    """Write the hourly bitmaps as a table of set bits, sorted by window inside each file."""
    path = f"{new_run_dir(spark, 'uv_bitmap_build')}/bits"
    bits = bloom.uv_bitmap_build(_actions(spark, d)).sortWithinPartitions("window_end", "bit_offset")
    write_table(bits, path)
    return spark.read.parquet(path).select("window_end", "bit_offset")


def uv_bitmap_merge(spark: SparkSession, d: str) -> DataFrame:
    """Merge the views into a store seeded from the stored bitmaps; the store then holds the union."""
    store, _ = _seeded_store(spark, d, "uv_bitmap_merge")
    candidates = materialize(bloom.uv_bitmap_build(_actions(spark, d)))
    store.add_bits(bloom.unset_bits(candidates, store.bits(candidates)))
    return store.bits()


def latest_uv_counts(spark: SparkSession, d: str) -> DataFrame:
    """Upsert the merged count of every window into the store's count table."""
    store, run = _seeded_store(spark, d, "latest_uv_counts")
    jobs.bloom_load(spark, store, _actions(spark, d), run)
    return store.counts()


def uv_bloom_resume(spark: SparkSession, d: str) -> DataFrame:
    """Resume the rising count from the stored bitmaps; only unset bits emit."""
    store, run = _seeded_store(spark, d, "uv_bloom_resume")
    return jobs.bloom_load(spark, store, _actions(spark, d), run)


def uv_bloom_job(spark: SparkSession, d: str) -> DataFrame:
    """The Bloom visitor job: parse the log, test bits against stored bitmaps, emit rising counts, keep state."""
    store, run = _seeded_store(spark, d, "uv_bloom_job")
    return jobs.uv_bloom_job(spark, _lines(spark, d), store, run)


def uv_bloom_file_by_file(spark: SparkSession, d: str) -> DataFrame:
    """Load log files in name order into stored bitmaps, reporting new bits per file and hour."""
    store, run = _seeded_store(spark, d, "uv_bloom_file_by_file")
    return jobs.file_by_file_load(spark, _lines(spark, d), store, run)


# Log lines and topic records


def parse_log_lines(spark: SparkSession, d: str) -> DataFrame:
    """Typed actions of the log lines that pass the strict five-field format."""
    return logs.valid_actions(_lines(spark, d))


def reject_log_lines(spark: SparkSession, d: str) -> DataFrame:
    """Write the invalid lines to a quarantine table and return it."""
    path = f"{new_run_dir(spark, 'reject_log_lines')}/quarantine"
    write_table(logs.rejected_lines(_lines(spark, d)), path)
    return spark.read.parquet(path)


def strict_log_load(spark: SparkSession, d: str) -> DataFrame:
    """Typed actions of every log line, failing the load on any invalid line."""
    return jobs.strict_log_load(spark, _lines(spark, d), new_run_dir(spark, "strict_log_load"))


def log_file_quality(spark: SparkSession, d: str) -> DataFrame:
    """Per log file: lines, valid and invalid lines, views and out-of-order lines."""
    return quality.log_file_quality(_lines(spark, d))


def stream_late_rows(spark: SparkSession, d: str) -> DataFrame:
    """Hourly views kept and dropped when each file is replayed with a zero-delay watermark."""
    return quality.late_view_drops(_lines(spark, d))


def dedup_topic_records(spark: SparkSession, d: str) -> DataFrame:
    """Topic records with redelivered copies dropped, each message once."""
    return topic.dedup_records(_records(spark, d))


def parse_topic_records(spark: SparkSession, d: str) -> DataFrame:
    """Typed messages; undecodable or invalid payloads go to a quarantine table."""
    path = f"{new_run_dir(spark, 'parse_topic_records')}/quarantine"
    records = _records(spark, d)
    upsert_partitions(topic.rejected_records(records), path, ["kafka_partition"])
    return topic.topic_actions(records)


# Batch jobs


def hot_items_report_job(spark: SparkSession, d: str) -> DataFrame:
    """The hot-items job: parse the log, count per item per sliding hour, write one leaderboard per window."""
    return jobs.hot_items_report_job(spark, _lines(spark, d), new_run_dir(spark, "hot_items_report_job"))


def hot_items_sql_job(spark: SparkSession, d: str) -> DataFrame:
    """Register actions and window counts as views, rank in SQL, write the top five."""
    return jobs.hot_items_sql_job(spark, _actions(spark, d), new_run_dir(spark, "hot_items_sql_job"))


def hot_items_all_sql_job(spark: SparkSession, d: str) -> DataFrame:
    """One SQL statement filters, windows, counts and ranks; the top five are written out."""
    return jobs.hot_items_all_sql_job(spark, _actions(spark, d), new_run_dir(spark, "hot_items_all_sql_job"))


def page_view_job(spark: SparkSession, d: str) -> DataFrame:
    """The page-view job: parse the log, salted partial counts, hourly totals written out."""
    return jobs.page_view_job(spark, _lines(spark, d), new_run_dir(spark, "page_view_job"))


def unique_visitor_job(spark: SparkSession, d: str) -> DataFrame:
    """The exact visitor job: parse the log, distinct viewers per hour written out."""
    return jobs.unique_visitor_job(spark, _lines(spark, d), new_run_dir(spark, "unique_visitor_job"))


def topic_publish_job(spark: SparkSession, d: str) -> DataFrame:
    """Every raw log line as one keyless message of the hotitems topic, in line order per file."""
    return jobs.topic_publish_job(spark, _lines(spark, d), new_run_dir(spark, "topic_publish_job"))


def log_ingest_job(spark: SparkSession, d: str) -> DataFrame:
    """Land the log as a typed table partitioned by event date; bad lines quarantined; reloads replace a file."""
    run = new_run_dir(spark, "log_ingest_job")
    return jobs.log_ingest_job(spark, _lines(spark, d), f"{run}/actions", f"{run}/quarantine")


# Streams


def stream_item_counts(spark: SparkSession, d: str) -> DataFrame:
    """Streaming views per item per sliding hour, each window emitted when it closes."""
    return sjobs.stream_item_counts(spark, tables.table_path(d, "shop_actions"), new_run_dir(spark, "stream_item_counts"))


def stream_hot_items(spark: SparkSession, d: str) -> DataFrame:
    """Streaming top five per sliding hour, each window ranked once when it closes."""
    return sjobs.stream_hot_items(spark, tables.table_path(d, "shop_actions"), new_run_dir(spark, "stream_hot_items"))


def stream_hot_items_changelog(spark: SparkSession, d: str) -> DataFrame:
    """Streaming top-five ranking as retractions and additions per micro-batch."""
    return sjobs.stream_hot_items_changelog(
        spark, tables.table_path(d, "shop_actions"), new_run_dir(spark, "stream_hot_items_changelog")
    )


def stream_pv(spark: SparkSession, d: str) -> DataFrame:
    """Streaming hourly page views, each hour emitted once when it closes."""
    return sjobs.stream_pv(spark, tables.table_path(d, "shop_actions"), new_run_dir(spark, "stream_pv"))


def stream_uv_exact(spark: SparkSession, d: str) -> DataFrame:
    """Streaming exact hourly visitors, each hour emitted once when it closes."""
    return sjobs.stream_uv_exact(spark, tables.table_path(d, "shop_actions"), new_run_dir(spark, "stream_uv_exact"))


def stream_uv_live(spark: SparkSession, d: str) -> DataFrame:
    """Live Bloom-style hourly visitors, upserted on every batch."""
    return sjobs.stream_uv_live(spark, tables.table_path(d, "shop_actions"), new_run_dir(spark, "stream_uv_live"))


def stream_log_replay(spark: SparkSession, d: str) -> DataFrame:
    """Replay the bounded log as a stream; the end of input closes every window."""
    return sjobs.stream_log_replay(spark, tables.table_path(d, "log_lines"), new_run_dir(spark, "stream_log_replay"))


def topic_ingest_job(spark: SparkSession, d: str) -> DataFrame:
    """Land topic messages as a typed table exactly once per message, with a quarantine."""
    return sjobs.topic_ingest_job(spark, tables.table_path(d, "topic_records"), new_run_dir(spark, "topic_ingest_job"))


def hot_items_stream_job(spark: SparkSession, d: str) -> DataFrame:
    """Streaming top five per sliding hour from the topic, each message counted once."""
    return sjobs.hot_items_stream_job(
        spark, tables.table_path(d, "topic_records"), new_run_dir(spark, "hot_items_stream_job")
    )


def page_view_stream_job(spark: SparkSession, d: str) -> DataFrame:
    """Streaming hourly page views from the topic through salted partials."""
    return sjobs.page_view_stream_job(
        spark, tables.table_path(d, "topic_records"), new_run_dir(spark, "page_view_stream_job")
    )


def unique_visitor_stream_job(spark: SparkSession, d: str) -> DataFrame:
    """Streaming exact hourly visitors from the topic."""
    return sjobs.unique_visitor_stream_job(
        spark, tables.table_path(d, "topic_records"), new_run_dir(spark, "unique_visitor_stream_job")
    )


def uv_live_stream_job(spark: SparkSession, d: str) -> DataFrame:
    """Live Bloom-style hourly visitors from the topic, upserted per batch."""
    return sjobs.uv_live_stream_job(spark, tables.table_path(d, "topic_records"), new_run_dir(spark, "uv_live_stream_job"))


def hot_items_approx(spark: SparkSession, d: str) -> DataFrame:
    """Approximate top five per sliding hour from per-pane frequent-item sketches."""
    return approx.hot_items_approx(_actions(spark, d))


def hot_items_daily_top_n(spark: SparkSession, d: str) -> DataFrame:
    """The five most viewed items of every UTC day."""
    return hot_items.hot_items_daily_top_n(_actions(spark, d))


def funnel_hourly(spark: SparkSession, d: str) -> DataFrame:
    """Distinct visitors per funnel step per clock hour, and those who viewed and bought."""
    return traffic.funnel_hourly(_actions(spark, d))


# Visits, purchases and visitors


def visitor_sessions_job(spark: SparkSession, d: str) -> DataFrame:
    """Each visitor's actions grouped into visits separated by half an hour without any."""
    return jobs.visitor_sessions_job(spark, _actions(spark, d), new_run_dir(spark, "visitor_sessions_job"))


def also_bought_items(spark: SparkSession, d: str) -> DataFrame:
    """For each item sold, the five others that most of its buyers also bought."""
    return purchases.also_bought_items(_actions(spark, d))


def visitor_recommendations_job(spark: SparkSession, d: str) -> DataFrame:
    """Five items for each buyer that they haven't bought, going by buyers of the same items."""
    return jobs.visitor_recommendations_job(spark, _actions(spark, d), new_run_dir(spark, "visitor_recommendations_job"))


def item_conversion(spark: SparkSession, d: str) -> DataFrame:
    """For each item viewed, how many viewers go on to buy it and how long they take."""
    return purchases.item_conversion(_actions(spark, d))


def visitor_retention(spark: SparkSession, d: str) -> DataFrame:
    """How many of the visitors first seen on a day come back on each later day."""
    return visitors.visitor_retention(_actions(spark, d))


def crawler_filter_job(spark: SparkSession, d: str) -> DataFrame:
    """Each day's crawlers; the page views without theirs are written."""
    return jobs.crawler_filter_job(spark, _actions(spark, d), new_run_dir(spark, "crawler_filter_job"))


def clean_actions_job(spark: SparkSession, d: str) -> DataFrame:
    """Each known action once, with one category an item; unknown behaviours are set aside."""
    return jobs.clean_actions_job(spark, _actions(spark, d), new_run_dir(spark, "clean_actions_job"))


def abandoned_carts_stream_job(spark: SparkSession, d: str) -> DataFrame:
    """Streaming report of items put in a cart that the visitor doesn't buy within a day."""
    return sjobs.abandoned_carts_stream_job(spark, tables.table_path(d, "shop_actions"), new_run_dir(spark, "abandoned_carts_stream_job"))


# The topic and the log compared over time


def traffic_revisions_job(spark: SparkSession, d: str) -> DataFrame:
    """Daily runs over the topic, each revising the hourly views and visitors that its messages change."""
    return revisions.traffic_revisions_job(spark, _records(spark, d), new_run_dir(spark, "traffic_revisions_job"))


def view_arrival_delay(spark: SparkSession, d: str) -> DataFrame:
    """How long after each hour's end its page views keep arriving, to choose a stream's delay."""
    return arrival.view_arrival_delay(topic.topic_actions(_records(spark, d)))


def source_reconciliation_job(spark: SparkSession, d: str) -> DataFrame:
    """The action table, the log and the topic compared hour by hour; actions that the table lost are written."""
    return jobs.source_reconciliation_job(spark, _actions(spark, d), _lines(spark, d), _records(spark, d), new_run_dir(spark, "source_reconciliation_job"))


def topic_publish_ordered_job(spark: SparkSession, d: str) -> DataFrame:
    """Every raw log line as a message whose headers hold its file and line number."""
    return jobs.topic_publish_ordered_job(spark, _lines(spark, d), new_run_dir(spark, "topic_publish_ordered_job"))
