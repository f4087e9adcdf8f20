-- The best items of {n} groups are {n} different ones: no item below the least of them is listed.
WITH best AS (
  SELECT window_end, max(cnt) AS cnt FROM {counts_view} GROUP BY window_end, pmod(xxhash64(item_id), {n})
),
least AS (
  SELECT window_end, if(count(*) = {n}, min(cnt), 0) AS least_cnt FROM best GROUP BY window_end
)
SELECT item_id, window_end, cnt, row_num
FROM (
  SELECT /*+ BROADCAST(least) */ item_id, window_end, cnt,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS BIGINT) AS row_num
  FROM {counts_view} JOIN least USING (window_end)
  WHERE cnt >= least_cnt
)
WHERE row_num <= {n}
