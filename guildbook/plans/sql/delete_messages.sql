WITH judged AS (
    SELECT DISTINCT seq, message_id, m.user_id AS author, CASE
        WHEN role_id = 1 THEN 'muted'
        WHEN role_id = 2 AND m.user_id <> c.user_id THEN 'not_author'
        WHEN message_id IS NOT NULL AND m.id IS NULL
          OR c.server_id IS NOT NULL AND c.server_id NOT IN (SELECT id FROM servers)
          OR c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM users)
          OR m.user_id IS NOT NULL AND m.user_id NOT IN (SELECT id FROM users) THEN 'foreign_key'
    END AS reason
    FROM procedure_calls c
    LEFT JOIN users_in_servers USING (user_id, server_id)
    LEFT JOIN messages_in_servers m ON m.id = c.message_id
    WHERE kind = 'delete'
), stored AS (
    SELECT seq, author AS deleted_of_id,
           (SELECT coalesce(max(id), 0) FROM audit_logs) + row_number() OVER (ORDER BY seq)
               AS audit_id
    FROM judged
    WHERE reason IS NULL
)
SELECT seq, message_id, if(reason IS NULL, 'accepted', 'rejected') AS outcome, reason,
       audit_id, deleted_of_id
FROM judged LEFT JOIN stored USING (seq)
