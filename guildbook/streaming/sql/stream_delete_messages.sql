WITH judged AS (
    SELECT DISTINCT seq, message_id, m.is_deleted AS was_deleted, c.user_id, (
        role_id = 1 OR role_id = 2 AND m.user_id <> c.user_id
        OR c.server_id IS NOT NULL AND c.server_id NOT IN (SELECT id FROM servers)
        OR c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM users)
        OR m.user_id IS NOT NULL AND m.user_id NOT IN (SELECT id FROM users)
    ) IS NOT TRUE AS ok
    FROM procedure_calls c
    LEFT JOIN users_in_servers USING (user_id, server_id)
    LEFT JOIN messages_in_servers m ON m.id = c.message_id
    WHERE kind = 'delete' AND m.id IS NOT NULL
)
SELECT message_id, count(*) FILTER (ok) AS n_accepted, count(*) FILTER (NOT ok) AS n_rejected,
       bool_or(was_deleted OR ok) AS is_deleted,
       first(user_id ORDER BY seq) FILTER (ok) AS first_deleter_id
FROM judged
GROUP BY message_id
