-- Cohorts by distinct active days: 3 distinct days spanning fewer than 7 days.
WITH d AS (
  SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(floor(epoch(time_stamp) / 86400) AS INTEGER) AS day
  FROM engagement WHERE user_id IS NOT NULL AND visited IS NOT NULL),
m AS (SELECT user_id, COUNT(*) AS m FROM d GROUP BY user_id),
s AS (SELECT user_id, day - LAG(day, 2) OVER (PARTITION BY user_id ORDER BY day) AS span FROM d),
a AS (SELECT user_id, COALESCE(BOOL_OR(span < 7), false) AS hit FROM s GROUP BY user_id),
ids AS (SELECT DISTINCT user_id FROM engagement WHERE user_id IS NOT NULL),
c AS (
  SELECT ids.user_id,
         CASE WHEN COALESCE(m.m, 0) < 3 THEN 'low' WHEN a.hit THEN 'adopted' ELSE 'sporadic' END AS user_segment
  FROM ids LEFT JOIN m USING (user_id) LEFT JOIN a USING (user_id))
SELECT user_id, user_segment = 'adopted' AS adopted, user_segment FROM c
