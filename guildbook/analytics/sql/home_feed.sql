SELECT r.user_id,
       (row_number() OVER (PARTITION BY r.user_id ORDER BY m.sent_at DESC, m.id DESC))::INTEGER
           AS position,
       m.id AS message_id, m.server_id, u.username AS author, m.sent_at
FROM users_in_servers r
JOIN messages_in_servers m ON m.server_id = r.server_id
JOIN users u ON u.id = m.user_id
JOIN servers s ON s.id = m.server_id
WHERE r.role_id IN (1, 2, 3) AND NOT m.is_deleted AND m.sent_at IS NOT NULL
QUALIFY position <= 20
