-- Rows failing each data check on users.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(creation_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(creation_time, '%Y-%m-%d %H:%M:%S') END AS created
  FROM users),
c AS (SELECT user_id, COUNT(*) AS k FROM users WHERE user_id IS NOT NULL GROUP BY user_id),
w AS (
  SELECT COUNT(*) AS rows,
         (SELECT COALESCE(SUM(k), 0) FROM c WHERE k > 1) AS repeated_user_id,
         COUNT(*) FILTER (WHERE creation_time IS NULL) AS null_creation_time,
         COUNT(*) FILTER (WHERE creation_time IS NOT NULL AND created IS NULL) AS unparsable_creation_time,
         COUNT(*) FILTER (WHERE creation_source IS NULL) AS null_creation_source,
         COUNT(*) FILTER (WHERE creation_source IS NOT NULL AND creation_source NOT IN
             ('GUEST_INVITE', 'ORG_INVITE', 'PERSONAL_PROJECTS', 'SIGNUP', 'SIGNUP_GOOGLE_AUTH')) AS unknown_creation_source,
         COUNT(*) FILTER (WHERE last_session_creation_time IS NULL OR last_session_creation_time = 0) AS never_seen,
         COUNT(*) FILTER (WHERE last_session_creation_time IS NOT NULL AND last_session_creation_time <> 0
                          AND created IS NOT NULL AND last_session_creation_time < epoch(created)) AS last_before_creation,
         COUNT(*) FILTER (WHERE invited_by_user_id = 0) AS inviter_zero,
         COUNT(*) FILTER (WHERE invited_by_user_id IS NOT NULL AND invited_by_user_id <> 0
                          AND invited_by_user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS dangling_inviter,
         COUNT(*) FILTER (WHERE opted_in_to_mailing_list IS NULL OR opted_in_to_mailing_list NOT IN (0, 1)
                          OR enabled_for_marketing_drip IS NULL OR enabled_for_marketing_drip NOT IN (0, 1)) AS bad_flag
  FROM t)
SELECT "check", CAST(n AS BIGINT) AS n FROM w UNPIVOT (n FOR "check" IN (rows, repeated_user_id, null_creation_time,
  unparsable_creation_time, null_creation_source, unknown_creation_source, never_seen, last_before_creation,
  inviter_zero, dangling_inviter, bad_flag))
