SELECT id, username, verified
FROM users
WHERE username IN (SELECT username FROM row_writes WHERE kind = 'join')
