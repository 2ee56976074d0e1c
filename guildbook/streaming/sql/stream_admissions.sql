SELECT seq, u.id AS user_id, s.id AS server_id, if('role_id' IN column_list, role_id, 2) AS role_id,
       CASE WHEN u.id IS NULL OR s.id IS NULL THEN 'unresolved'
            WHEN NOT u.verified AND s.security_level = 'Level 2' THEN 'skipped'
            ELSE 'passed' END AS gate
FROM row_writes w
LEFT JOIN users u ON u.username = w.username
LEFT JOIN servers s ON s.server_name = w.server_name
WHERE kind = 'join'
