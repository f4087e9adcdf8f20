WITH panes AS (
  SELECT /*+ REPARTITION(item_id) */ item_id, floor(ts / {slide}) AS pane, count(*) AS pane_cnt
  FROM {actions_view}
  WHERE behavior = :behavior
  GROUP BY item_id, floor(ts / {slide})
),
-- A pane raises its item's count in the first window that covers it and lowers it after the last.
changes AS (
  SELECT item_id, inline(array(
    named_struct('at', pane + 1, 'more', pane_cnt),
    named_struct('at', pane + 1 + {panes}, 'more', -pane_cnt)))
  FROM panes
),
steps AS (
  SELECT item_id, at, lead(at) OVER (PARTITION BY item_id ORDER BY at) AS next,
         sum(more) OVER (PARTITION BY item_id ORDER BY at ROWS UNBOUNDED PRECEDING) AS cnt
  FROM changes
),
-- Windows in a row with equal counts, from the one that ends in slot "at" to before "next".
spans AS (
  SELECT item_id, cnt, at, next FROM steps WHERE next > at AND cnt > 0
),
-- The best items of {n} groups are {n} different ones: no item below the least of them is listed.
best AS (
  SELECT at, max(cnt) AS cnt FROM spans GROUP BY at, pmod(xxhash64(item_id), {n})
),
least AS (
  SELECT at AS slot, if(count(*) = {n}, min(cnt), 0) AS least_cnt FROM best GROUP BY at
),
-- The lowest bound of the windows that a span may cover: windows are written out for few items only.
lowest AS (
  SELECT at, if(count(*) = {panes}, min(least_cnt), 0) AS lowest_cnt
  FROM least LATERAL VIEW explode(sequence(slot - {panes} + 1, slot)) s AS at
  GROUP BY at
),
able AS (
  SELECT /*+ BROADCAST(lowest) */ item_id, cnt, at, next FROM spans JOIN lowest USING (at) WHERE cnt >= lowest_cnt
),
counts AS (
  SELECT item_id, cnt, slot FROM able LATERAL VIEW explode(sequence(at, next - 1)) w AS slot
)
SELECT item_id, cnt, window_end, row_num
FROM (
  SELECT /*+ BROADCAST(least) */ item_id, cnt, slot * {slide_ms} AS window_end,
         CAST(row_number() OVER (PARTITION BY slot ORDER BY cnt DESC, item_id ASC) AS BIGINT) AS row_num
  FROM counts LEFT JOIN least USING (slot)
  WHERE cnt >= coalesce(least_cnt, 0)
)
WHERE row_num <= {n}
