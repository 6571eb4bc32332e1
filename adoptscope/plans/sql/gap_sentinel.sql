-- Visit aggregates with 999 hours where an account has at most one visit.
WITH h AS (
  SELECT user_id, visited, time_stamp, CAST(floor(epoch(time_stamp) / 3600) AS BIGINT) AS hr
  FROM engagement WHERE user_id IS NOT NULL),
g AS (
  SELECT user_id, visited, COALESCE(hr - LAG(hr) OVER (PARTITION BY user_id ORDER BY time_stamp), 0) AS gap FROM h),
a AS (
  SELECT user_id, AVG(CAST(gap AS DOUBLE)) AS mu, CAST(COALESCE(SUM(visited), 0) AS BIGINT) AS n_visits
  FROM g GROUP BY user_id)
SELECT user_id, CASE WHEN n_visits <= 1 THEN 999.0 ELSE mu END AS intersession_mu, n_visits FROM a
