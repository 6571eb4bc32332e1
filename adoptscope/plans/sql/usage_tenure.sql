-- Whole days from sign-up to last session, floored; 0 when either is missing.
WITH h AS (
  SELECT user_id, visited, time_stamp, CAST(floor(epoch(time_stamp) / 3600) AS BIGINT) AS hr
  FROM engagement WHERE user_id IS NOT NULL),
g AS (
  SELECT user_id, visited, COALESCE(hr - LAG(hr) OVER (PARTITION BY user_id ORDER BY time_stamp), 0) AS gap FROM h),
a AS (
  SELECT user_id, AVG(CAST(gap AS DOUBLE)) AS mu, CAST(COALESCE(SUM(visited), 0) AS BIGINT) AS n_visits
  FROM g GROUP BY user_id),
t AS (
  SELECT *, CASE WHEN regexp_full_match(creation_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(creation_time, '%Y-%m-%d %H:%M:%S') END AS created
  FROM users),
f AS (
  SELECT t.user_id, t.opted_in_to_mailing_list, t.enabled_for_marketing_drip,
         CAST(COALESCE(t.invited_by_user_id, 0) <> 0 AS INTEGER) AS invited_by_user_id,
         CASE WHEN t.last_session_creation_time IS NOT NULL AND t.last_session_creation_time <> 0
                   AND t.created IS NOT NULL
              THEN CAST(floor((t.last_session_creation_time - epoch(t.created)) / 86400) AS BIGINT)
              ELSE 0 END AS usage_tenure,
         CAST(COALESCE(t.creation_source = 'GUEST_INVITE', false) AS INTEGER) AS creation_source_GUEST_INVITE,
         CAST(COALESCE(t.creation_source = 'ORG_INVITE', false) AS INTEGER) AS creation_source_ORG_INVITE,
         CAST(COALESCE(t.creation_source = 'PERSONAL_PROJECTS', false) AS INTEGER) AS creation_source_PERSONAL_PROJECTS,
         CAST(COALESCE(t.creation_source = 'SIGNUP', false) AS INTEGER) AS creation_source_SIGNUP,
         CAST(COALESCE(t.creation_source = 'SIGNUP_GOOGLE_AUTH', false) AS INTEGER) AS creation_source_SIGNUP_GOOGLE_AUTH,
         CASE WHEN COALESCE(a.n_visits, 0) <= 1 THEN 999.0 ELSE a.mu END AS intersession_mu,
         COALESCE(a.n_visits, 0) AS n_visits
  FROM t LEFT JOIN a USING (user_id))
SELECT user_id, usage_tenure FROM f
