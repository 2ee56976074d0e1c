SELECT r.server_id, r.user_id, u.username, r.role_id,
       count(m.id) AS n_messages, max(m.sent_at) AS last_sent_at
FROM users_in_servers r
JOIN users u ON u.id = r.user_id AND NOT u.verified
JOIN servers s ON s.id = r.server_id AND s.security_level = 'Level 2'
LEFT JOIN messages_in_servers m ON m.user_id = r.user_id AND m.server_id = r.server_id
GROUP BY ALL
