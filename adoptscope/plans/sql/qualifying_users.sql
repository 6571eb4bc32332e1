-- Accounts with at least 3 visits.
SELECT user_id, CAST(SUM(visited) AS BIGINT) AS n_visits
FROM engagement WHERE user_id IS NOT NULL GROUP BY user_id HAVING SUM(visited) >= 3
