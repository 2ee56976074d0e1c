SELECT m.id, u.username, s.server_name, m.message, m.attachment, m.sent_at
FROM messages_in_servers m
JOIN users u ON u.id = m.user_id
JOIN servers s ON s.id = m.server_id
WHERE NOT m.is_deleted AND NOT EXISTS (
    FROM procedure_calls c LEFT JOIN users_in_servers r USING (user_id, server_id)
    WHERE c.kind = 'delete' AND c.message_id = m.id
      AND (r.role_id = 1 OR r.role_id = 2 AND c.user_id <> m.user_id) IS NOT TRUE
      AND (c.user_id IS NULL OR c.user_id IN (SELECT id FROM users))
      AND (c.server_id IS NULL OR c.server_id IN (SELECT id FROM servers))
)
