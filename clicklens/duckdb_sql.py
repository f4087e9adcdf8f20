"""What each job returns, stated as DuckDB SQL over the input tables.

The statements read views named after the tables (shop_actions, log_lines,
topic_records, visitor_bits) and are written straight from the definitions,
independently of the Spark plans, so the test suite can compare the two.
Jobs whose result is open (salt assignment, estimates) have no statement;
their tests check laws and error bounds instead.
"""

from __future__ import annotations

# Building blocks -----------------------------------------------------------

_VIEWS = "SELECT * FROM shop_actions WHERE behavior = 'pv'"

_HOUR_END = "CAST((floor(ts / 3600) + 1) * 3600000 AS BIGINT)"

_OFFSET_29 = (
    "list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), "
    "lambda c: CAST(ascii(c) AS BIGINT)), lambda h, c: (h * 61 + c) & 536870911)"
)

_OFFSET_6 = (
    "list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), "
    "lambda c: CAST(ascii(c) AS BIGINT)), lambda h, c: (h * 61 + c) & 63)"
)

_PRIOR_BITS = """
SELECT DISTINCT CAST(bitmap_key AS BIGINT) AS window_end, bit_offset
FROM visitor_bits
WHERE TRY_CAST(bitmap_key AS BIGINT) IS NOT NULL
  AND CAST(TRY_CAST(bitmap_key AS BIGINT) AS VARCHAR) = bitmap_key
"""


def _parsed(source: str, keep: str) -> str:
    """Typed fields and a rejection reason for every row of ``source`` holding ``line``."""
    return f"""
SELECT {keep}, line,
  CASE WHEN n >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
  CASE WHEN n >= 5 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
  CASE WHEN n >= 5 AND regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS category_id,
  CASE WHEN n >= 5 THEN f[4] END AS behavior,
  CASE WHEN n >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS ts
FROM (
  SELECT *, len(f) AS n FROM (
    SELECT {keep}, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM {source}
  )
)
"""


def _with_reason(parsed: str) -> str:
    return f"""
SELECT *,
  CASE WHEN line = '' THEN 'empty line'
       WHEN len(string_split(regexp_replace(line, ',+$', ''), ',')) < 5 THEN 'fewer than five fields'
       WHEN user_id IS NULL THEN 'bad user_id'
       WHEN item_id IS NULL THEN 'bad item_id'
       WHEN category_id IS NULL THEN 'bad category_id'
       WHEN ts IS NULL THEN 'bad ts'
  END AS reason
FROM ({parsed})
"""


_LINES_PARSED = _with_reason(_parsed("log_lines", "file_name, line_no"))

_VALID_LINES = f"SELECT file_name, line_no, user_id, item_id, category_id, behavior, ts FROM ({_LINES_PARSED}) WHERE reason IS NULL"

_LINE_VIEWS = f"SELECT * FROM ({_VALID_LINES}) WHERE behavior = 'pv'"

_RECORDS_ONCE = "SELECT DISTINCT * FROM topic_records"

_RECORDS_DECODED = f"SELECT topic, kafka_partition, kafka_offset, publish_ts, try(decode(payload)) AS line FROM ({_RECORDS_ONCE})"

_TOPIC_ACTIONS = f"""
SELECT kafka_partition, kafka_offset, publish_ts, user_id, item_id, category_id, behavior, ts
FROM ({_with_reason(_parsed(f"({_RECORDS_DECODED}) WHERE line IS NOT NULL", "topic, kafka_partition, kafka_offset, publish_ts"))})
WHERE reason IS NULL
"""

_TOPIC_VIEWS = f"SELECT * FROM ({_TOPIC_ACTIONS}) WHERE behavior = 'pv'"


def _sliding_counts(views: str) -> str:
    return f"""
SELECT item_id, CAST((floor(ts / 300) + k) * 300000 AS BIGINT) AS window_end, count(*) AS cnt
FROM ({views}) v, range(1, 13) g(k)
GROUP BY 1, 2
"""


def _top5(counts: str, order: str = "cnt DESC, item_id") -> str:
    return f"""
SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY {order}) AS BIGINT) AS row_num
FROM ({counts}) QUALIFY row_num <= 5
"""


def _report(ranking: str) -> str:
    return f"""
SELECT window_end,
  repeat('=', 35) || chr(10) || 'Window end: '
  || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || '.' || CAST((window_end % 1000) // 100 AS VARCHAR)
  || chr(10)
  || string_agg('NO ' || row_num || ': item ID = ' || item_id || ' views = ' || cnt || chr(10), '' ORDER BY row_num)
  || repeat('=', 31) || chr(10) || chr(10) AS report
FROM ({ranking}) GROUP BY window_end
"""


def _hourly(views: str, metric: str, value: str) -> str:
    return f"SELECT '{metric}' AS metric, {_HOUR_END} AS window_end, {value} AS cnt FROM ({views}) GROUP BY 2"


def _running(bits: str) -> str:
    return f"""
SELECT 'uv' AS metric, window_end, CAST(g.k AS BIGINT) AS cnt
FROM (SELECT window_end, count(*) AS n FROM ({bits}) GROUP BY 1) c, generate_series(1, c.n) g(k)
"""


def _resume(bits: str) -> str:
    return f"""
WITH prior AS ({_PRIOR_BITS}),
fresh AS (SELECT DISTINCT * FROM ({bits}) EXCEPT SELECT * FROM prior),
p AS (SELECT window_end, count(*) AS p FROM prior GROUP BY 1),
m AS (SELECT window_end, count(*) AS m FROM fresh GROUP BY 1)
SELECT 'uv' AS metric, m.window_end, CAST(coalesce(p.p, 0) + g.k AS BIGINT) AS cnt
FROM m LEFT JOIN p USING (window_end), generate_series(1, m.m) g(k)
"""


def _view_bits(views: str, offset: str = _OFFSET_29) -> str:
    return f"SELECT DISTINCT {_HOUR_END} AS window_end, {offset} AS bit_offset FROM ({views})"


def _earlier_max(valid_only: bool) -> str:
    rows = f"({_LINES_PARSED})" + (" WHERE reason IS NULL" if valid_only else "")
    return f"""
SELECT *, max(CASE WHEN reason IS NULL THEN ts END) OVER (
  PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
FROM {rows}
"""


# Statements ------------------------------------------------------------------

VIEW_EVENTS = f"SELECT user_id, item_id, category_id, ts, to_timestamp(ts) AS event_time FROM ({_VIEWS})"

ITEM_VIEWS_PER_SLIDING_HOUR = _sliding_counts(_VIEWS)

TOP_ITEMS_PER_SLIDING_HOUR = f"SELECT item_id, window_end, cnt, row_num FROM ({_top5(ITEM_VIEWS_PER_SLIDING_HOUR)})"

TOP_ITEMS_PER_SLIDING_HOUR_SQL_ORDER = f"SELECT item_id, cnt, window_end, row_num FROM ({TOP_ITEMS_PER_SLIDING_HOUR})"

TOP_ITEMS_PER_CLOCK_HOUR = f"""
SELECT item_id, window_end, cnt, row_num FROM ({_top5(
    f"SELECT item_id, {_HOUR_END} AS window_end, count(*) AS cnt FROM ({_VIEWS}) GROUP BY 1, 2")})
"""

TOP_CATEGORIES_PER_SLIDING_HOUR = f"""
SELECT category_id, window_end, cnt, row_num FROM ({_top5(f'''
SELECT category_id, CAST((floor(ts / 300) + k) * 300000 AS BIGINT) AS window_end, count(*) AS cnt
FROM ({_VIEWS}) v, range(1, 13) g(k) WHERE category_id IS NOT NULL GROUP BY 1, 2''', "cnt DESC, category_id")})
"""

ITEM_VIEWS_AND_VIEWERS_PER_SLIDING_HOUR = f"""
SELECT item_id, CAST((floor(ts / 300) + k) * 300000 AS BIGINT) AS window_end,
       count(*) AS cnt, count(DISTINCT user_id) AS visitors
FROM ({_VIEWS}) v, range(1, 13) g(k) GROUP BY 1, 2
"""

TOP_ITEMS_BY_VIEWERS_PER_SLIDING_HOUR = f"""
SELECT item_id, window_end, visitors, row_num FROM ({_top5(
    f"SELECT item_id, window_end, visitors FROM ({ITEM_VIEWS_AND_VIEWERS_PER_SLIDING_HOUR})", "visitors DESC, item_id")})
"""

LEADERBOARD_PER_SLIDING_HOUR = _report(TOP_ITEMS_PER_SLIDING_HOUR)

PAGE_VIEWS_PER_HOUR = _hourly(_VIEWS, "pv", "count(*)")

VISITORS_PER_HOUR = _hourly(_VIEWS, "uv", "count(DISTINCT user_id)")

ACTIONS_PER_BEHAVIOR_PER_HOUR = f"SELECT {_HOUR_END} AS window_end, behavior, count(*) AS cnt FROM shop_actions GROUP BY 1, 2"

VIEWS_AND_VISITORS_PER_DAY = f"""
SELECT CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ({_VIEWS}) GROUP BY 1
"""

CATEGORY_VIEWS_PER_HOUR = f"""
SELECT category_id, {_HOUR_END} AS window_end, count(*) AS cnt, count(DISTINCT user_id) AS visitors
FROM ({_VIEWS}) WHERE category_id IS NOT NULL GROUP BY 1, 2
"""

HOURLY_TRAFFIC = f"""
SELECT window_end, pv, uv, uv_bloom, CAST(pv AS DOUBLE) / uv AS views_per_visitor FROM (
  SELECT {_HOUR_END} AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv,
         count(DISTINCT {_OFFSET_29}) AS uv_bloom
  FROM ({_VIEWS}) GROUP BY 1)
"""

VISITOR_OFFSET_PER_USER = f"SELECT user_id, {_OFFSET_29} AS bit_offset FROM (SELECT DISTINCT user_id FROM shop_actions)"

BLOOM_VISITORS_PER_HOUR = _hourly(_VIEWS, "uv", f"count(DISTINCT {_OFFSET_29})")

BLOOM_VISITORS_PER_HOUR_64_BITS = _hourly(_VIEWS, "uv", f"count(DISTINCT {_OFFSET_6})")

BLOOM_LOSS_PER_HOUR = f"""
SELECT window_end, uv, uv_bloom, uv - uv_bloom AS lost, CAST(uv - uv_bloom AS DOUBLE) / uv AS loss_ratio FROM (
  SELECT {_HOUR_END} AS window_end, count(DISTINCT user_id) AS uv, count(DISTINCT {_OFFSET_29}) AS uv_bloom
  FROM ({_VIEWS}) GROUP BY 1)
"""

SET_BITS_PER_HOUR = _view_bits(_VIEWS)

MERGED_SET_BITS_PER_HOUR = f"SELECT * FROM ({_PRIOR_BITS}) UNION SELECT * FROM ({SET_BITS_PER_HOUR})"

MERGED_BLOOM_COUNT_PER_HOUR = f"SELECT 'uv' AS metric, window_end, count(*) AS cnt FROM ({MERGED_SET_BITS_PER_HOUR}) GROUP BY 2"

RISING_BLOOM_COUNTS = _running(SET_BITS_PER_HOUR)

RESUMED_BLOOM_COUNTS = _resume(SET_BITS_PER_HOUR)

RESUMED_BLOOM_COUNTS_FROM_LOG = _resume(_view_bits(_LINE_VIEWS))

NEW_BITS_PER_FILE = f"""
WITH b AS (
  SELECT {_HOUR_END} AS window_end, {_OFFSET_29} AS bit_offset, min(file_name) AS file_name
  FROM ({_LINE_VIEWS}) GROUP BY 1, 2),
fresh AS (SELECT * FROM b WHERE (window_end, bit_offset) NOT IN (SELECT (window_end, bit_offset) FROM ({_PRIOR_BITS})))
SELECT file_name, window_end, count(*) AS new_bits FROM fresh GROUP BY 1, 2
"""

VALID_LOG_ACTIONS = _VALID_LINES

INVALID_LOG_LINES = f"SELECT file_name, line_no, line, reason FROM ({_LINES_PARSED}) WHERE reason IS NOT NULL"

LOG_FILE_REPORT = f"""
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
  count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines,
  count(*) FILTER (WHERE reason IS NULL AND behavior = 'pv') AS views,
  count(*) FILTER (WHERE reason IS NULL AND prev_max IS NOT NULL AND ts < prev_max) AS late_lines
FROM ({_earlier_max(False)}) GROUP BY 1
"""

KEPT_AND_DROPPED_LATE_VIEWS = f"""
SELECT window_end,
  count(*) FILTER (WHERE NOT dropped) AS cnt,
  count(*) FILTER (WHERE dropped) AS dropped
FROM (
  SELECT {_HOUR_END} AS window_end, coalesce(prev_max * 1000 >= {_HOUR_END}, false) AS dropped
  FROM ({_earlier_max(True)}) WHERE behavior = 'pv')
GROUP BY 1
"""

LOG_LEADERBOARD_PER_SLIDING_HOUR = _report(
    f"SELECT item_id, window_end, cnt, row_num FROM ({_top5(_sliding_counts(_LINE_VIEWS))})"
)

LOG_ITEM_VIEWS_PER_SLIDING_HOUR = _sliding_counts(_LINE_VIEWS)

LOG_PAGE_VIEWS_PER_HOUR = _hourly(_LINE_VIEWS, "pv", "count(*)")

LOG_VISITORS_PER_HOUR = _hourly(_LINE_VIEWS, "uv", "count(DISTINCT user_id)")

LOG_MESSAGES = "SELECT 'hotitems' AS topic, CAST(NULL AS VARCHAR) AS key, line AS value FROM log_lines"

LANDED_LOG_ACTIONS = f"SELECT *, to_timestamp(ts) AS event_time FROM ({_VALID_LINES})"

TOPIC_MESSAGES_ONCE = _RECORDS_ONCE

TOPIC_ACTIONS = _TOPIC_ACTIONS

TOPIC_TOP_ITEMS_PER_SLIDING_HOUR = f"SELECT item_id, window_end, cnt, row_num FROM ({_top5(_sliding_counts(_TOPIC_VIEWS))})"

TOPIC_PAGE_VIEWS_PER_HOUR = _hourly(_TOPIC_VIEWS, "pv", "count(*)")

TOPIC_VISITORS_PER_HOUR = _hourly(_TOPIC_VIEWS, "uv", "count(DISTINCT user_id)")

TOPIC_BLOOM_VISITORS_PER_HOUR = _hourly(_TOPIC_VIEWS, "uv", f"count(DISTINCT {_OFFSET_29})")

TOP_ITEMS_PER_DAY = f"""
SELECT item_id, day, cnt, row_num FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, item_id) AS BIGINT) AS row_num
  FROM (SELECT item_id, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day, count(*) AS cnt
        FROM ({_VIEWS}) GROUP BY 1, 2)
  QUALIFY row_num <= 5)
"""

FUNNEL_VISITORS_PER_HOUR = f"""
SELECT window_end,
  sum(pv) AS pv_visitors, sum(fav) AS fav_visitors, sum(cart) AS cart_visitors, sum(buy) AS buy_visitors,
  sum(pv * buy) AS viewed_and_bought
FROM (
  SELECT {_HOUR_END} AS window_end, user_id,
    max(CASE WHEN behavior = 'pv' THEN 1 ELSE 0 END) AS pv,
    max(CASE WHEN behavior = 'fav' THEN 1 ELSE 0 END) AS fav,
    max(CASE WHEN behavior = 'cart' THEN 1 ELSE 0 END) AS cart,
    max(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END) AS buy
  FROM shop_actions WHERE behavior IN ('pv', 'fav', 'cart', 'buy') GROUP BY 1, 2)
GROUP BY 1
"""

SESSIONS = """
WITH marked AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM shop_actions),
numbered AS (SELECT *, sum(CASE WHEN pause IS NULL OR pause >= 1800 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS actions,
  count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT item_id) AS items
FROM numbered GROUP BY user_id, session
"""

_PURCHASES = "SELECT DISTINCT user_id, item_id FROM shop_actions WHERE behavior = 'buy'"

_COMPANIONS = f"""
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS row_num, other_item_id, buyers
FROM (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS buyers
      FROM ({_PURCHASES}) a JOIN ({_PURCHASES}) b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2)
QUALIFY row_num <= 5
"""

ALSO_BOUGHT = f"""
SELECT c.*, buyers / n AS share FROM ({_COMPANIONS}) c
JOIN (SELECT item_id, count(*) AS n FROM ({_PURCHASES}) GROUP BY 1) USING (item_id)
"""

RECOMMENDATIONS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS row_num, item_id, score
FROM (SELECT p.user_id, c.other_item_id AS item_id, sum(c.buyers) AS score
      FROM ({_PURCHASES}) p JOIN ({_COMPANIONS}) c ON c.item_id = p.item_id GROUP BY 1, 2) o
WHERE NOT EXISTS (SELECT 1 FROM ({_PURCHASES}) own WHERE own.user_id = o.user_id AND own.item_id = o.item_id)
QUALIFY row_num <= 5
"""

CONVERSION = f"""
WITH viewers AS (SELECT user_id, item_id, min(ts) AS viewed FROM ({_VIEWS}) GROUP BY 1, 2),
delays AS (SELECT v.item_id, min(b.ts) - any_value(viewed) AS delay FROM viewers v
  LEFT JOIN (SELECT * FROM shop_actions WHERE behavior = 'buy') b ON b.user_id = v.user_id AND b.item_id = v.item_id AND b.ts >= viewed
  GROUP BY v.item_id, v.user_id)
SELECT item_id, count(*) AS viewers, count(delay) AS buyers, count(delay) / count(*) AS conversion, quantile_disc(delay, 0.5) AS median_delay
FROM delays GROUP BY item_id
"""

RETENTION = f"""
WITH days AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts) AS DATE) AS day FROM ({_VIEWS})),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, any_value(cohort_size) AS cohort_size,
  count(*) AS visitors, count(*) / any_value(cohort_size) AS retention
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY 1, 2
"""

CRAWLERS = """
WITH visitors AS (SELECT CAST(to_timestamp(ts) AS DATE) AS day, user_id, count(*) FILTER (behavior = 'pv') AS views,
    count(DISTINCT item_id) FILTER (behavior = 'pv') AS items, count(*) FILTER (behavior IN ('cart', 'fav', 'buy')) AS acts
  FROM shop_actions GROUP BY 1, 2),
days AS (SELECT day, sum(views) AS pv, count(*) FILTER (views > 0) AS uv FROM visitors GROUP BY 1)
SELECT day, user_id, views, items, views / pv AS share FROM visitors JOIN days USING (day) WHERE acts = 0 AND views * uv > 20 * pv
"""

CLEAN_ACTIONS = """
WITH usual AS (SELECT item_id, category_id FROM shop_actions WHERE category_id IS NOT NULL GROUP BY item_id, category_id
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, category_id) = 1)
SELECT DISTINCT user_id, item_id, usual.category_id, behavior, ts
FROM shop_actions LEFT JOIN usual USING (item_id) WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
"""

ABANDONED_CARTS = """
SELECT DISTINCT user_id, item_id, ts AS cart_ts FROM shop_actions c WHERE behavior = 'cart' AND NOT EXISTS (
  SELECT 1 FROM shop_actions b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts BETWEEN c.ts AND c.ts + 86400)
"""

TRAFFIC_REVISIONS = f"""
WITH views AS (SELECT CAST(publish_ts AT TIME ZONE 'UTC' AS DATE) AS run_day, {_HOUR_END} AS window_end, user_id
  FROM ({_TOPIC_ACTIONS}) WHERE behavior = 'pv'),
runs AS (SELECT run_day, window_end, count(*) AS new_views FROM views GROUP BY 1, 2)
SELECT r.run_day, r.window_end, any_value(r.new_views) AS new_views, count(*) AS pv, count(DISTINCT v.user_id) AS uv
FROM runs r JOIN views v ON v.window_end = r.window_end AND v.run_day <= r.run_day GROUP BY 1, 2
"""

ARRIVAL_DELAYS = f"""
WITH waits AS (SELECT window_end, greatest(0, (epoch_us(publish_ts) - window_end * 1000 + 999) // 1000) AS wait
  FROM (SELECT publish_ts, {_HOUR_END} AS window_end FROM ({_TOPIC_ACTIONS}) WHERE behavior = 'pv')),
ranked AS (SELECT *, count(*) OVER (PARTITION BY window_end ORDER BY wait RANGE UNBOUNDED PRECEDING) AS upto,
  count(*) OVER (PARTITION BY window_end) AS total FROM waits)
SELECT window_end, count(*) AS views, count(*) FILTER (wait > 0) AS late_views,
  min(wait) FILTER (upto * 100 >= total * 99) AS wait_99_ms, max(wait) AS wait_all_ms
FROM ranked GROUP BY 1
"""

SOURCES_COMPARED = f"""
WITH t AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM shop_actions),
l AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM ({_VALID_LINES})),
m AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM ({_TOPIC_ACTIONS})),
all_rows AS (SELECT ts, 1 AS t, 0 AS l, 0 AS m, 0 AS lost FROM t UNION ALL SELECT ts, 0, 1, 0, 0 FROM l UNION ALL SELECT ts, 0, 0, 1, 0 FROM m
  UNION ALL SELECT ts, 0, 0, 0, 1 FROM ((SELECT * FROM l UNION SELECT * FROM m) EXCEPT SELECT * FROM t))
SELECT {_HOUR_END} AS window_end, sum(t) AS table_actions, sum(l) AS log_actions, sum(m) AS topic_actions, sum(lost) AS lost FROM all_rows GROUP BY 1
"""

LOG_MESSAGES_WITH_PLACE = """
SELECT 'hotitems' AS topic, CAST(NULL AS VARCHAR) AS key, line AS value,
  [{'key': 'file_name', 'value': encode(file_name)}, {'key': 'line_no', 'value': encode(CAST(line_no AS VARCHAR))}] AS headers
FROM log_lines
"""

# Job name -> statement stating its result.
BY_JOB = {
    "view_events": VIEW_EVENTS,
    "item_window_counts": ITEM_VIEWS_PER_SLIDING_HOUR,
    "hot_items_top_n": TOP_ITEMS_PER_SLIDING_HOUR,
    "hot_items_view_sql": TOP_ITEMS_PER_SLIDING_HOUR,
    "hot_items_sql": TOP_ITEMS_PER_SLIDING_HOUR_SQL_ORDER,
    "hot_items_sql_job": TOP_ITEMS_PER_SLIDING_HOUR,
    "hot_items_all_sql_job": TOP_ITEMS_PER_SLIDING_HOUR_SQL_ORDER,
    "stream_hot_items": TOP_ITEMS_PER_SLIDING_HOUR,
    "stream_item_counts": ITEM_VIEWS_PER_SLIDING_HOUR,
    "hot_items_hourly_top_n": TOP_ITEMS_PER_CLOCK_HOUR,
    "hot_categories_top_n": TOP_CATEGORIES_PER_SLIDING_HOUR,
    "item_window_visitors": ITEM_VIEWS_AND_VIEWERS_PER_SLIDING_HOUR,
    "hot_items_by_visitors": TOP_ITEMS_BY_VIEWERS_PER_SLIDING_HOUR,
    "hot_items_report": LEADERBOARD_PER_SLIDING_HOUR,
    "pv_hourly": PAGE_VIEWS_PER_HOUR,
    "pv_salted_total": PAGE_VIEWS_PER_HOUR,
    "stream_pv": PAGE_VIEWS_PER_HOUR,
    "uv_exact": VISITORS_PER_HOUR,
    "stream_uv_exact": VISITORS_PER_HOUR,
    "behavior_counts_hourly": ACTIONS_PER_BEHAVIOR_PER_HOUR,
    "daily_pv_uv": VIEWS_AND_VISITORS_PER_DAY,
    "category_hourly_views": CATEGORY_VIEWS_PER_HOUR,
    "hourly_traffic_summary": HOURLY_TRAFFIC,
    "visitor_offsets": VISITOR_OFFSET_PER_USER,
    "uv_bloom": BLOOM_VISITORS_PER_HOUR,
    "stream_uv_live": BLOOM_VISITORS_PER_HOUR,
    "uv_bloom_small": BLOOM_VISITORS_PER_HOUR_64_BITS,
    "uv_bloom_loss": BLOOM_LOSS_PER_HOUR,
    "uv_bitmap_build": SET_BITS_PER_HOUR,
    "uv_bitmap_merge": MERGED_SET_BITS_PER_HOUR,
    "latest_uv_counts": MERGED_BLOOM_COUNT_PER_HOUR,
    "uv_bloom_running": RISING_BLOOM_COUNTS,
    "uv_bloom_resume": RESUMED_BLOOM_COUNTS,
    "uv_bloom_job": RESUMED_BLOOM_COUNTS_FROM_LOG,
    "uv_bloom_file_by_file": NEW_BITS_PER_FILE,
    "parse_log_lines": VALID_LOG_ACTIONS,
    "reject_log_lines": INVALID_LOG_LINES,
    "log_file_quality": LOG_FILE_REPORT,
    "stream_late_rows": KEPT_AND_DROPPED_LATE_VIEWS,
    "hot_items_report_job": LOG_LEADERBOARD_PER_SLIDING_HOUR,
    "stream_log_replay": LOG_ITEM_VIEWS_PER_SLIDING_HOUR,
    "page_view_job": LOG_PAGE_VIEWS_PER_HOUR,
    "unique_visitor_job": LOG_VISITORS_PER_HOUR,
    "topic_publish_job": LOG_MESSAGES,
    "log_ingest_job": LANDED_LOG_ACTIONS,
    "dedup_topic_records": TOPIC_MESSAGES_ONCE,
    "parse_topic_records": TOPIC_ACTIONS,
    "topic_ingest_job": TOPIC_ACTIONS,
    "hot_items_stream_job": TOPIC_TOP_ITEMS_PER_SLIDING_HOUR,
    "page_view_stream_job": TOPIC_PAGE_VIEWS_PER_HOUR,
    "unique_visitor_stream_job": TOPIC_VISITORS_PER_HOUR,
    "uv_live_stream_job": TOPIC_BLOOM_VISITORS_PER_HOUR,
    "hot_items_daily_top_n": TOP_ITEMS_PER_DAY,
    "funnel_hourly": FUNNEL_VISITORS_PER_HOUR,
    "visitor_sessions_job": SESSIONS,
    "also_bought_items": ALSO_BOUGHT,
    "visitor_recommendations_job": RECOMMENDATIONS,
    "item_conversion": CONVERSION,
    "visitor_retention": RETENTION,
    "crawler_filter_job": CRAWLERS,
    "clean_actions_job": CLEAN_ACTIONS,
    "abandoned_carts_stream_job": ABANDONED_CARTS,
    "traffic_revisions_job": TRAFFIC_REVISIONS,
    "view_arrival_delay": ARRIVAL_DELAYS,
    "source_reconciliation_job": SOURCES_COMPARED,
    "topic_publish_ordered_job": LOG_MESSAGES_WITH_PLACE,
}
