"""Streaming jobs over the action table and the message topic.

Each job reads its input as a stream, keeps its state in the run's
checkpoint, and writes to a sink that survives a restart without losing or
repeating rows: the Parquet file sink (committed through its own log) or a
foreachBatch writer that overwrites the batch's own partition. Jobs return
the sink read back as a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions import (
    CART,
    DAY_SECONDS,
    PURCHASE,
    SLIDING_SIZE_SECONDS,
    SLIDING_SLIDE_SECONDS,
    is_view,
    pane_index,
    panes_per_window,
)
from clicklens.operators.ranking import ranking_changelog, top_n_of_spans
from clicklens.operators.views import page_views
from clicklens.operators.windows import sliding_spans_of_panes, windows_of_spans
from clicklens.sinks.files import read_or_empty, upsert_partitions
from clicklens.sources.log_lines import valid_actions
from clicklens.sources.tables import LOG_LINES, SHOP_ACTIONS, TOPIC_RECORDS
from clicklens.sources.topic import MESSAGE_ID, dedup_records, rejected_records, topic_actions
from clicklens.streaming import views as sv
from clicklens.streaming.runner import idempotent_batch_writer, run_bounded
from clicklens.streaming.sources import MARKER_TS, read_parquet_stream

# A watermark delay for bounded input: no row of it is late, in whatever order the files come,
# also next to times given in milliseconds. A stream without end needs a delay that fits its
# sources, since it keeps its state that long; ``operators.arrival`` measures one.
WHOLE_INPUT = "30000000 days"

MARKER_ACTION = {"user_id": 0, "item_id": 0, "category_id": 0, "behavior": None, "ts": MARKER_TS}
MARKER_LINE = {"file_name": "~closing-marker", "line_no": 1, "line": f"0,0,0,,{MARKER_TS}"}
MARKER_RECORD = {
    "topic": "~closing-marker",
    "kafka_partition": -1,
    "kafka_offset": -1,
    "msg_key": None,
    "payload": f"0,0,0,,{MARKER_TS}".encode(),
    "publish_ts": dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc),
    "ts_type": 0,
}


def _prepare_marker_dir(spark: SparkSession, run_dir: str, schema) -> str:
    path = f"{run_dir}/marker"
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return path


def action_stream(spark: SparkSession, actions_path: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """The action table as a stream, plus the run's marker source, with event time."""
    marker = _prepare_marker_dir(spark, run_dir, SHOP_ACTIONS)
    data = read_parquet_stream(spark, actions_path, SHOP_ACTIONS, max_files)
    return sv.with_event_time(data.unionByName(read_parquet_stream(spark, marker, SHOP_ACTIONS)))


def log_line_stream(spark: SparkSession, lines_path: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Raw log lines as a stream, parsed; only valid lines remain, with event time."""
    marker = _prepare_marker_dir(spark, run_dir, LOG_LINES)
    data = read_parquet_stream(spark, lines_path, LOG_LINES, max_files)
    lines = data.unionByName(read_parquet_stream(spark, marker, LOG_LINES))
    return sv.with_event_time(valid_actions(lines))


def _file_sink(df: DataFrame, path: str, mode: str = "append"):
    return lambda: df.writeStream.outputMode(mode).format("parquet").option("path", path)


def _read(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def _read_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("metric string, cnt long, window_end long").parquet(path).select("metric", "window_end", "cnt")


def _item_windows(spark: SparkSession, views: DataFrame, run_dir: str, out: str, result: Callable[[DataFrame], DataFrame], seen: DataFrame | None = None):
    """Writer of ``result`` for every sliding window, once, in the batch that closes it.

    ``result`` turns spans of equal counts per item into rows with a ``window_end``.
    Views are stored as counts per item and pane, not kept in state. When windows
    close, the panes that they cover are read and added up. A late view counts in
    the windows that are still open. A batch that runs again overwrites its outputs.
    """
    panes = f"{run_dir}/panes"
    pane_sink, sink = idempotent_batch_writer(panes), idempotent_batch_writer(out)
    slide_ms, covering = SLIDING_SLIDE_SECONDS * 1000, panes_per_window(SLIDING_SIZE_SECONDS, SLIDING_SLIDE_SECONDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        pane_sink(batch.groupBy("item_id", pane_index("ts").alias("pane"), "closed").agg(F.count(F.lit(1)).alias("pane_cnt")), batch_id)
        stored = spark.read.schema("item_id long, pane long, closed long, pane_cnt long, batch_id long").parquet(panes)
        first, last = stored.where(F.col("batch_id") == batch_id).agg(F.min("closed"), F.max("closed")).first()
        if first is not None:
            near = stored.where((F.col("batch_id") <= batch_id) & F.col("pane").between(first // slide_ms - covering, last // slide_ms - 1))
            sink(result(sliding_spans_of_panes(near, ["item_id"])).where(F.col("window_end").between(first, last)), batch_id)

    return lambda: sv.views_and_closed_windows(views, seen).writeStream.outputMode("append").foreachBatch(write)


def _counts(spans: DataFrame) -> DataFrame:
    return windows_of_spans(spans).select("item_id", "window_end", "cnt")


def _ranking(n: int) -> Callable[[DataFrame], DataFrame]:
    return lambda spans: top_n_of_spans(spans, "item_id", n=n).select("item_id", "window_end", "cnt", "row_num")


def _read_item_windows(spark: SparkSession, path: str, *more: str) -> DataFrame:
    columns = ["item_id", "window_end", "cnt", *more]
    return read_or_empty(spark, path, ", ".join(f"{c} long" for c in columns)).select(*columns)


def _total_batches(path: str):
    sink = idempotent_batch_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("window_end").agg(F.sum("cnt").cast("bigint").alias("cnt"))
        sink(totals.select(F.lit("pv").alias("metric"), "window_end", "cnt"), batch_id)

    return write


def _upsert_batches(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch.select("metric", F.col("cnt").cast("bigint").alias("cnt"), "window_end"), path, ["window_end"])

    return write


# Shop-action streams


def stream_item_counts(spark: SparkSession, actions_path: str, run_dir: str, max_files: int | None = None,
                       delay: str = WHOLE_INPUT, drop_late: bool = False, close: bool = True) -> DataFrame:
    views = sv.watermarked_views(action_stream(spark, actions_path, run_dir, max_files), delay)
    out = f"{run_dir}/item_counts"
    run_bounded(spark, _item_windows(spark, views, run_dir, out, _counts), run_dir, SHOP_ACTIONS, MARKER_ACTION, close, drop_late=drop_late)
    return _read_item_windows(spark, out)


def stream_hot_items(spark: SparkSession, actions_path: str, run_dir: str, max_files: int | None = None,
                     delay: str = WHOLE_INPUT, drop_late: bool = False, n: int = 5, close: bool = True) -> DataFrame:
    """The first ``n`` items of every sliding window, ranked once, when it closes."""
    views = sv.watermarked_views(action_stream(spark, actions_path, run_dir, max_files), delay)
    out = f"{run_dir}/ranking"
    run_bounded(spark, _item_windows(spark, views, run_dir, out, _ranking(n)), run_dir, SHOP_ACTIONS, MARKER_ACTION, close, drop_late=drop_late)
    return _read_item_windows(spark, out, "row_num")


def stream_pv(spark: SparkSession, actions_path: str, run_dir: str, max_files: int | None = None,
              delay: str = WHOLE_INPUT, drop_late: bool = False, close: bool = True) -> DataFrame:
    pv = sv.hourly_views(sv.watermarked_views(action_stream(spark, actions_path, run_dir, max_files), delay))
    out = f"{run_dir}/pv"
    run_bounded(spark, _file_sink(pv, out), run_dir, SHOP_ACTIONS, MARKER_ACTION, close, drop_late=drop_late)
    return _read(spark, out, ["metric", "window_end", "cnt"])


def stream_uv_exact(spark: SparkSession, actions_path: str, run_dir: str, max_files: int | None = None,
                    delay: str = WHOLE_INPUT, drop_late: bool = False, close: bool = True) -> DataFrame:
    uv = sv.hourly_visitors(sv.watermarked_views(action_stream(spark, actions_path, run_dir, max_files), delay))
    out = f"{run_dir}/uv"
    run_bounded(spark, _file_sink(uv, out), run_dir, SHOP_ACTIONS, MARKER_ACTION, close, drop_late=drop_late)
    return _read(spark, out, ["metric", "window_end", "cnt"])


def stream_uv_live(spark: SparkSession, actions_path: str, run_dir: str, max_files: int | None = None,
                   delay: str = WHOLE_INPUT, drop_late: bool = False) -> DataFrame:
    """Update mode: every batch upserts the current count of each hour it changed."""
    live = sv.live_bloom_visitors(sv.watermarked_views(action_stream(spark, actions_path, run_dir, max_files), delay))
    out = f"{run_dir}/uv_counts"

    def writer():
        return live.writeStream.outputMode("update").foreachBatch(_upsert_batches(out))

    run_bounded(spark, writer, run_dir, close=False, drop_late=drop_late)
    return _read_counts(spark, out)


def stream_log_replay(spark: SparkSession, lines_path: str, run_dir: str, max_files: int | None = None,
                      delay: str = WHOLE_INPUT, drop_late: bool = False) -> DataFrame:
    """Replay the bounded log as a stream; the closing marker makes the end of input close every window."""
    views = sv.watermarked_views(log_line_stream(spark, lines_path, run_dir, max_files), delay)
    out = f"{run_dir}/item_counts"
    run_bounded(spark, _item_windows(spark, views, run_dir, out, _counts), run_dir, LOG_LINES, MARKER_LINE, drop_late=drop_late)
    return _read_item_windows(spark, out)


def abandoned_carts_stream_job(spark: SparkSession, actions_path: str, run_dir: str, max_files: int | None = None,
                               delay: str = WHOLE_INPUT, drop_late: bool = False, close: bool = True,
                               deadline_seconds: int = DAY_SECONDS) -> DataFrame:
    """Report every cart action whose item its visitor doesn't buy within ``deadline_seconds``, once.

    Cart actions wait in the state of an outer join for purchases of the same
    visitor and item. One that still has none when the watermark passes its
    deadline comes out without a match. Both sides keep the watermark of all actions.
    """
    wm = action_stream(spark, actions_path, run_dir, max_files).withWatermark("event_time", delay)

    def those(behavior: str) -> DataFrame:
        return wm.where(F.when(is_view("behavior", behavior), F.col("event_time")).isNotNull())

    carts = those(CART).select("user_id", "item_id", F.col("ts").alias("cart_ts"), F.col("event_time").alias("put")).dropDuplicates(["user_id", "item_id", "put"])
    buys = those(PURCHASE).select(F.col("user_id").alias("buyer"), F.col("item_id").alias("bought"), F.col("event_time").alias("paid"))
    in_time = (F.col("paid") >= F.col("put")) & (F.col("paid") <= F.col("put") + F.expr(f"interval {deadline_seconds} seconds"))
    settled = carts.join(buys, (F.col("user_id") == F.col("buyer")) & (F.col("item_id") == F.col("bought")) & in_time, "left_outer")
    out = f"{run_dir}/abandoned"
    run_bounded(spark, _file_sink(settled.where("buyer is null").select("user_id", "item_id", "cart_ts"), out), run_dir,
                SHOP_ACTIONS, MARKER_ACTION, close, drop_late=drop_late)
    return _read(spark, out, ["user_id", "item_id", "cart_ts"])


# Topic streams


def _watermarked_messages(spark, records_path, run_dir, max_files, delay):
    marker = _prepare_marker_dir(spark, run_dir, TOPIC_RECORDS)
    data = read_parquet_stream(spark, records_path, TOPIC_RECORDS, max_files)
    recs = data.unionByName(read_parquet_stream(spark, marker, TOPIC_RECORDS))
    return sv.with_event_time(topic_actions(recs, deduplicate=False, with_topic=True)).withWatermark("event_time", delay)


def _views_once(messages):
    """Views of the topic, each message once.

    A query may hold one watermark only, so here it is on the event time of
    the parsed line: valid lines get their event time, then redelivered copies
    (which carry the same event time) are dropped within the watermark, before
    the view filter and the windows.
    """
    return sv.only_views(messages.dropDuplicatesWithinWatermark(list(MESSAGE_ID)))


def _topic_views(spark, records_path, run_dir, max_files, delay):
    return _views_once(_watermarked_messages(spark, records_path, run_dir, max_files, delay))


def topic_ingest_job(spark: SparkSession, records_path: str, run_dir: str, max_files: int | None = None) -> DataFrame:
    """Land topic messages as a typed table and a quarantine, exactly once per message.

    A batch leaves out messages that earlier batches have landed or set aside,
    however much later a copy arrives. Only stored rows in the batch's range of
    offsets are read for that. A batch that runs again ignores its own rows.
    """
    recs = read_parquet_stream(spark, records_path, TOPIC_RECORDS, max_files)
    typed_path = f"{run_dir}/actions"
    quarantine_path = f"{run_dir}/quarantine"
    typed_sink = idempotent_batch_writer(typed_path)
    quarantine_sink = idempotent_batch_writer(quarantine_path)
    stored_id = "topic string, kafka_partition int, kafka_offset long, batch_id long"
    nothing = spark.createDataFrame([], TOPIC_RECORDS)
    typed_sink(topic_actions(nothing, with_topic=True), -1)
    quarantine_sink(rejected_records(nothing), -1)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            low, high = batch.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
            stored = spark.read.schema(stored_id).parquet(typed_path).unionByName(spark.read.schema(stored_id).parquet(quarantine_path))
            earlier = stored.where((F.col("batch_id") != batch_id) & F.col("kafka_offset").between(low, high))
            new = dedup_records(batch).join(earlier, list(MESSAGE_ID), "left_anti").persist()
            typed_sink(topic_actions(new, deduplicate=False, with_topic=True), batch_id)
            quarantine_sink(rejected_records(new, deduplicate=False), batch_id)
            new.unpersist()
        finally:
            batch.unpersist()

    run_bounded(spark, lambda: recs.writeStream.outputMode("append").foreachBatch(write), run_dir, close=False)
    return _read(spark, typed_path, ["kafka_partition", "kafka_offset", "publish_ts", "user_id", "item_id",
                                     "category_id", "behavior", "ts"])


def hot_items_stream_job(spark: SparkSession, records_path: str, run_dir: str, max_files: int | None = None,
                         delay: str = WHOLE_INPUT, drop_late: bool = False, close: bool = True, n: int = 5) -> DataFrame:
    messages = _watermarked_messages(spark, records_path, run_dir, max_files, delay)
    out = f"{run_dir}/ranking"
    writer = _item_windows(spark, _views_once(messages), run_dir, out, _ranking(n), seen=sv.only_views(messages))
    run_bounded(spark, writer, run_dir, TOPIC_RECORDS, MARKER_RECORD, close, drop_late=drop_late)
    return _read_item_windows(spark, out, "row_num")


def page_view_stream_job(spark: SparkSession, records_path: str, run_dir: str, max_files: int | None = None,
                         delay: str = WHOLE_INPUT, drop_late: bool = False, close: bool = True) -> DataFrame:
    """Salted partial counts per hour in append mode; a window's partials arrive in one batch and are summed there."""
    partials = sv.salted_partials(_topic_views(spark, records_path, run_dir, max_files, delay))
    out = f"{run_dir}/pv"

    def writer():
        return partials.writeStream.outputMode("append").foreachBatch(_total_batches(out))

    run_bounded(spark, writer, run_dir, TOPIC_RECORDS, MARKER_RECORD, close, drop_late=drop_late)
    return _read(spark, out, ["metric", "window_end", "cnt"])


def unique_visitor_stream_job(spark: SparkSession, records_path: str, run_dir: str, max_files: int | None = None,
                              delay: str = WHOLE_INPUT, drop_late: bool = False, close: bool = True) -> DataFrame:
    uv = sv.hourly_visitors(_topic_views(spark, records_path, run_dir, max_files, delay))
    out = f"{run_dir}/uv"
    run_bounded(spark, _file_sink(uv, out), run_dir, TOPIC_RECORDS, MARKER_RECORD, close, drop_late=drop_late)
    return _read(spark, out, ["metric", "window_end", "cnt"])


def uv_live_stream_job(spark: SparkSession, records_path: str, run_dir: str, max_files: int | None = None,
                       delay: str = WHOLE_INPUT, drop_late: bool = False) -> DataFrame:
    live = sv.live_bloom_visitors(_topic_views(spark, records_path, run_dir, max_files, delay))
    out = f"{run_dir}/uv_counts"

    def writer():
        return live.writeStream.outputMode("update").foreachBatch(_upsert_batches(out))

    run_bounded(spark, writer, run_dir, close=False, drop_late=drop_late)
    return _read_counts(spark, out)


def _changelog_batches(spark: SparkSession, run_dir: str, n: int):
    """foreachBatch writer turning a batch of views into ranking changes.

    A batch's views are stored as counts per item and pane. The windows in its
    range of time are then ranked anew from the stored counts of that range;
    other windows keep their ranking. Two rankings are stored, ``n`` rows a
    window each: that of the batch before and that of the batch itself, in
    turns. A batch that runs again after a restart reads the same old ranking
    and overwrites its own outputs, so nothing is lost or repeated.
    """
    schema = "item_id long, window_end long, cnt long, row_num long"
    panes = f"{run_dir}/panes"
    pane_sink, change_sink = idempotent_batch_writer(panes), idempotent_batch_writer(f"{run_dir}/changes")
    covering = panes_per_window(SLIDING_SIZE_SECONDS, SLIDING_SLIDE_SECONDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        before, after = (f"{run_dir}/rankings/{turn % 2}" for turn in (batch_id - 1, batch_id))
        pane_sink(batch.groupBy("item_id", pane_index("ts").alias("pane")).agg(F.count(F.lit(1)).alias("pane_cnt")), batch_id)
        stored = spark.read.schema("item_id long, pane long, pane_cnt long, batch_id long").parquet(panes)
        low, high = stored.where(F.col("batch_id") == batch_id).agg(F.min("pane"), F.max("pane")).first()
        old = spark.read.schema(schema).parquet(before) if batch_id else spark.createDataFrame([], schema)
        new = old
        if low is not None:
            near = stored.where((F.col("batch_id") <= batch_id) & F.col("pane").between(low - covering + 1, high + covering - 1))
            touched = F.col("window_end").between(*((pane * SLIDING_SLIDE_SECONDS * 1000) for pane in (low + 1, high + covering)))
            ranked = top_n_of_spans(sliding_spans_of_panes(near, ["item_id"]), "item_id", n=n).where(touched)
            new = old.where(~touched).unionByName(ranked)
        new.select("item_id", "window_end", "cnt", "row_num").write.mode("overwrite").parquet(after)
        change_sink(ranking_changelog(old, spark.read.schema(schema).parquet(after)), batch_id)

    return write


def stream_hot_items_changelog(spark: SparkSession, actions_path: str, run_dir: str, max_files: int | None = None, n: int = 5) -> DataFrame:
    """Top-``n`` ranking per sliding window as a retract-and-add changelog, updated on every batch.

    Rows: is_add, item_id, window_end, cnt, row_num and the batch that
    emitted them. Applying the batches in order gives the current ranking.
    Views count however late they come, as no window is ever closed.
    """
    views = page_views(read_parquet_stream(spark, actions_path, SHOP_ACTIONS, max_files)).select("item_id", "ts")
    run_bounded(spark, lambda: views.writeStream.outputMode("append").foreachBatch(_changelog_batches(spark, run_dir, n)), run_dir, close=False)
    return spark.read.parquet(f"{run_dir}/changes").select("is_add", "item_id", "window_end", "cnt", "row_num", "batch_id")
