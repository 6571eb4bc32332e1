-- Rows failing each data check on the visit log; file order is the scan order of the table.
WITH e AS (SELECT *, ROW_NUMBER() OVER () AS rn FROM engagement),
w AS (
  SELECT COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
         COUNT(*) FILTER (WHERE visited IS NULL) AS null_visited,
         COUNT(*) FILTER (WHERE visited <> 1) AS visited_not_one,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL
                          AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_rows,
         (SELECT COUNT(*) - COUNT(DISTINCT (time_stamp, user_id, visited)) FROM e) AS repeated_rows,
         (SELECT COUNT(*) FROM (
            SELECT time_stamp < MAX(time_stamp) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
            FROM e) x WHERE late) AS out_of_order,
         COUNT(DISTINCT user_id) AS distinct_users
  FROM e)
SELECT "check", CAST(n AS BIGINT) AS n FROM w UNPIVOT (n FOR "check" IN (rows, null_user_id, null_visited,
  visited_not_one, orphan_rows, repeated_rows, out_of_order, distinct_users))
