-- Whether any full 3-visit gap-sum window is within 7 days, for accounts with usable rows.
WITH q AS (
  SELECT user_id, time_stamp, DATE '1970-01-01' + CAST(floor(epoch(time_stamp) / 86400) AS INTEGER) AS day
  FROM engagement WHERE user_id IS NOT NULL AND visited IS NOT NULL),
g AS (
  SELECT user_id, COALESCE(day - LAG(day) OVER (PARTITION BY user_id ORDER BY time_stamp), 0) AS gap,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY time_stamp) AS i
  FROM q),
r AS (
  SELECT user_id, CASE WHEN i >= 3 THEN
           SUM(gap) OVER (PARTITION BY user_id ORDER BY i ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS ws
  FROM g)
SELECT user_id, COALESCE(BOOL_OR(ws <= 7), false) AS hit FROM r GROUP BY user_id
