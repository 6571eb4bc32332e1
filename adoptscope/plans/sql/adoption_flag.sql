-- Adopted flag of each qualifying account under the gap-sum rule (k = 3, max_days = 7).
WITH e AS (
  SELECT user_id, visited, time_stamp,
         DATE '1970-01-01' + CAST(floor(epoch(time_stamp) / 86400) AS INTEGER) AS day
  FROM engagement WHERE user_id IS NOT NULL),
n AS (SELECT user_id, COALESCE(SUM(visited), 0) AS n_visits FROM e GROUP BY user_id),
q AS (
  SELECT e.user_id, e.day, e.time_stamp FROM e JOIN n USING (user_id)
  WHERE n.n_visits >= 3 AND e.visited IS NOT NULL),
g AS (
  SELECT user_id, COALESCE(day - LAG(day) OVER (PARTITION BY user_id ORDER BY time_stamp), 0) AS gap,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY time_stamp) AS i
  FROM q),
r AS (
  SELECT user_id, CASE WHEN i >= 3 THEN
           SUM(gap) OVER (PARTITION BY user_id ORDER BY i ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS ws
  FROM g),
a AS (SELECT user_id, COALESCE(BOOL_OR(ws <= 7), false) AS adopted FROM r GROUP BY user_id)
SELECT n.user_id, COALESCE(a.adopted, false) AS adopted FROM n LEFT JOIN a USING (user_id) WHERE n.n_visits >= 3
