-- Sum of visited per logged account.
SELECT user_id, CAST(COALESCE(SUM(visited), 0) AS BIGINT) AS n_visits
FROM engagement WHERE user_id IS NOT NULL GROUP BY user_id
