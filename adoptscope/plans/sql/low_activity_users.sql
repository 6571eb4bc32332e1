-- Logged accounts with fewer than 3 visits.
SELECT user_id, false AS adopted FROM engagement WHERE user_id IS NOT NULL
GROUP BY user_id HAVING COALESCE(SUM(visited), 0) < 3
