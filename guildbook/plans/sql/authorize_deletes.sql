WITH judged AS (
    SELECT DISTINCT seq, role_id, m.user_id AS author, CASE
        WHEN role_id = 1 THEN 'muted'
        WHEN role_id = 2 AND m.user_id <> c.user_id THEN 'not_author'
    END AS reason
    FROM procedure_calls c
    LEFT JOIN users_in_servers USING (user_id, server_id)
    LEFT JOIN messages_in_servers m ON m.id = c.message_id
    WHERE kind = 'delete'
)
SELECT seq, role_id, if(reason IS NULL, 'accepted', 'rejected') AS outcome, reason,
       if(reason IS NULL, author, NULL) AS deleted_of_id
FROM judged
