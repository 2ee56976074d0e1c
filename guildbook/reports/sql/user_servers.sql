SELECT m.user_id, m.server_id, s.display_name AS servers_name, r.role_in_server, r.permissions
FROM users_in_servers m
JOIN users u ON u.id = m.user_id
JOIN servers s ON s.id = m.server_id
JOIN (
    VALUES (1, 'Muted', 'Read'),
           (2, 'Member', 'Read,Write,Delete'),
           (3, 'Admin', 'Read,Write,Delete,Ban_Users,Update_Server_Settings')
) r(role_id, role_in_server, permissions) USING (role_id)
