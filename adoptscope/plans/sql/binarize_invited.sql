-- Inviter id reduced to an invited flag.
SELECT user_id, CAST(COALESCE(invited_by_user_id, 0) <> 0 AS INTEGER) AS invited_by_user_id FROM users
