-- Distinct (account, UTC day) pairs over rows with an account and a visited value.
SELECT user_id, DATE '1970-01-01' + CAST(floor(epoch(time_stamp) / 86400) AS INTEGER) AS day,
       COUNT(*) AS rows
FROM engagement WHERE user_id IS NOT NULL AND visited IS NOT NULL GROUP BY 1, 2
