SELECT id, server_name, security_level
FROM servers
WHERE server_name IN (SELECT server_name FROM row_writes WHERE kind = 'join')
