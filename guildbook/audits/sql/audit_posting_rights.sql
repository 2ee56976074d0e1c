SELECT m.id AS message_id, m.user_id, m.server_id,
       if(r.user_id IS NULL, 'not_member', 'no_write') AS reason
FROM messages_in_servers m
LEFT JOIN users_in_servers r ON r.user_id = m.user_id AND r.server_id = m.server_id
WHERE (r.role_id IN (2, 3)) IS NOT TRUE
