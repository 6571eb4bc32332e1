-- Visit aggregates for every account, 0 where it never visited.
WITH h AS (
  SELECT user_id, visited, time_stamp, CAST(floor(epoch(time_stamp) / 3600) AS BIGINT) AS hr
  FROM engagement WHERE user_id IS NOT NULL),
g AS (
  SELECT user_id, visited, COALESCE(hr - LAG(hr) OVER (PARTITION BY user_id ORDER BY time_stamp), 0) AS gap FROM h),
a AS (
  SELECT user_id, AVG(CAST(gap AS DOUBLE)) AS intersession_mu, CAST(COALESCE(SUM(visited), 0) AS BIGINT) AS n_visits
  FROM g GROUP BY user_id)
SELECT u.user_id, COALESCE(a.intersession_mu, 0.0) AS intersession_mu, COALESCE(a.n_visits, 0) AS n_visits
FROM users u LEFT JOIN a USING (user_id)
