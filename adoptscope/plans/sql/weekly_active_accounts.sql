-- Distinct active accounts, visits and rows per ISO week (UTC).
SELECT CAST(date_trunc('week', CAST(time_stamp AT TIME ZONE 'UTC' AS TIMESTAMP)) AS DATE) AS week,
       COUNT(DISTINCT user_id) AS active_accounts, CAST(COALESCE(SUM(visited), 0) AS BIGINT) AS visits,
       COUNT(*) AS rows
FROM engagement WHERE user_id IS NOT NULL GROUP BY 1
