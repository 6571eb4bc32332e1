-- Users without name, email, org_id and the raw times.
SELECT user_id, creation_source, opted_in_to_mailing_list, enabled_for_marketing_drip, invited_by_user_id FROM users
