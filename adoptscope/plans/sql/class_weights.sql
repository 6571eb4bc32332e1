-- Balanced class weights of the training label.
WITH ts AS (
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
  FROM t LEFT JOIN a USING (user_id)),
e AS (
  SELECT user_id, visited, time_stamp,
         DATE '1970-01-01' + CAST(floor(epoch(time_stamp) / 86400) AS INTEGER) AS day
  FROM engagement WHERE user_id IS NOT NULL),
n AS (SELECT user_id, COALESCE(SUM(visited), 0) AS nv FROM e GROUP BY user_id),
q AS (
  SELECT e.user_id, e.day, e.time_stamp FROM e JOIN n USING (user_id)
  WHERE n.nv >= 3 AND e.visited IS NOT NULL),
gd AS (
  SELECT user_id, COALESCE(day - LAG(day) OVER (PARTITION BY user_id ORDER BY time_stamp), 0) AS gap,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY time_stamp) AS i
  FROM q),
r AS (
  SELECT user_id, CASE WHEN i >= 3 THEN
           SUM(gap) OVER (PARTITION BY user_id ORDER BY i ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS ws
  FROM gd),
ad AS (SELECT user_id, COALESCE(BOOL_OR(ws <= 7), false) AS adopted FROM r GROUP BY user_id),
s AS (
  SELECT n.user_id, n.nv >= 3 AND COALESCE(ad.adopted, false) AS adopted,
         CASE WHEN n.nv < 3 THEN 'low' WHEN ad.adopted THEN 'adopted' ELSE 'sporadic' END AS user_segment
  FROM n LEFT JOIN ad USING (user_id)),
cf AS (SELECT f.*, s.adopted, s.user_segment FROM f JOIN s USING (user_id))
SELECT user_id, CAST(adopted AS INTEGER) AS label, opted_in_to_mailing_list, enabled_for_marketing_drip,
       invited_by_user_id, usage_tenure, creation_source_GUEST_INVITE, creation_source_ORG_INVITE,
       creation_source_PERSONAL_PROJECTS, creation_source_SIGNUP, creation_source_SIGNUP_GOOGLE_AUTH,
       intersession_mu, n_visits
FROM cf
),
tf AS (SELECT *, CAST(CAST('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT) % 5 AS INTEGER) AS fold FROM ts),
c AS (SELECT label, COUNT(*) AS n FROM tf GROUP BY label)
SELECT label, n, (SELECT SUM(n) FROM c) / ((SELECT COUNT(*) FROM c) * n) AS weight FROM c
