SELECT m.server_id, m.user_id, u.username, ['Muted', 'Member', 'Admin'][m.role_id] AS has_role
FROM users_in_servers m
JOIN users u ON u.id = m.user_id
WHERE m.role_id IN (1, 2, 3)
