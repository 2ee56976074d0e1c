SELECT s.id AS server_id, s.server_name, s.security_level,
       n_members, n_admins, n_muted, n_messages, n_deleted, n_posters, n_silent_members,
       last_sent_at
FROM servers s, LATERAL (
    SELECT count(*) AS n_members,
           count(*) FILTER (role_id = 3) AS n_admins,
           count(*) FILTER (role_id = 1) AS n_muted
    FROM users_in_servers WHERE server_id = s.id
), LATERAL (
    SELECT count(*) AS n_messages, count(*) FILTER (is_deleted) AS n_deleted,
           count(DISTINCT user_id) AS n_posters, max(sent_at) AS last_sent_at
    FROM messages_in_servers WHERE server_id = s.id
), LATERAL (
    SELECT count(*) AS n_silent_members
    FROM users_in_servers ANTI JOIN messages_in_servers USING (user_id, server_id)
    WHERE server_id = s.id
)
