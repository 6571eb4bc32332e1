-- Mean of hourly gaps between consecutive rows, without the leading 0; null for one row.
WITH h AS (
  SELECT user_id, time_stamp, CAST(floor(epoch(time_stamp) / 3600) AS BIGINT) AS hr
  FROM engagement WHERE user_id IS NOT NULL),
g AS (
  SELECT user_id, hr - LAG(hr) OVER (PARTITION BY user_id ORDER BY time_stamp) AS gap FROM h)
SELECT user_id, AVG(CAST(gap AS DOUBLE)) AS intersession_mu FROM g GROUP BY user_id
