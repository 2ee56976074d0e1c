WITH uses(path, use, deleted) AS (
    SELECT pfp, 'profile', false FROM users
    UNION ALL SELECT banner, 'server', false FROM servers
    UNION ALL SELECT icon, 'server', false FROM servers
    UNION ALL SELECT attachment, 'message', is_deleted FROM messages_in_servers
    UNION ALL SELECT attachment, 'dm', false FROM messages_in_dms
)
SELECT path,
       count(*) FILTER (use = 'profile') AS n_profile_uses,
       count(*) FILTER (use = 'server') AS n_server_uses,
       count(*) FILTER (use = 'message') AS n_message_uses,
       count(*) FILTER (use = 'dm') AS n_dm_uses,
       bool_and(deleted) AS only_deleted
FROM uses
WHERE path <> ''
GROUP BY path
