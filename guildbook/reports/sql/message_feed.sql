SELECT m.user_id, u.username, s.server_name, m.message, m.attachment, m.sent_at
FROM messages_in_servers m
JOIN users u ON u.id = m.user_id
JOIN servers s ON s.id = m.server_id
WHERE NOT m.is_deleted
