-- Mean of hourly gaps, the first row's 0 gap included.
WITH h AS (
  SELECT user_id, time_stamp, CAST(floor(epoch(time_stamp) / 3600) AS BIGINT) AS hr
  FROM engagement WHERE user_id IS NOT NULL),
g AS (
  SELECT user_id, COALESCE(hr - LAG(hr) OVER (PARTITION BY user_id ORDER BY time_stamp), 0) AS gap FROM h)
SELECT user_id, AVG(CAST(gap AS DOUBLE)) AS intersession_mu FROM g GROUP BY user_id
