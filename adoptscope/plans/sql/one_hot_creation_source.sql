-- One 0/1 column per sign-up source level.
SELECT user_id,
       CAST(COALESCE(creation_source = 'GUEST_INVITE', false) AS INTEGER) AS creation_source_GUEST_INVITE,
       CAST(COALESCE(creation_source = 'ORG_INVITE', false) AS INTEGER) AS creation_source_ORG_INVITE,
       CAST(COALESCE(creation_source = 'PERSONAL_PROJECTS', false) AS INTEGER) AS creation_source_PERSONAL_PROJECTS,
       CAST(COALESCE(creation_source = 'SIGNUP', false) AS INTEGER) AS creation_source_SIGNUP,
       CAST(COALESCE(creation_source = 'SIGNUP_GOOGLE_AUTH', false) AS INTEGER) AS creation_source_SIGNUP_GOOGLE_AUTH
FROM users
