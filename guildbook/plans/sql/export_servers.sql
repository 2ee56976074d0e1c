WITH audits AS (
    SELECT m.server_id, a.deleted_of_id, a.deleted_by_id
    FROM audit_logs a JOIN messages_in_servers m ON m.id = a.message_id
), mentions AS (
    SELECT server_id, user_id, 'member' AS part FROM users_in_servers
    UNION ALL SELECT server_id, user_id, 'author' FROM messages_in_servers
    UNION ALL SELECT server_id, deleted_of_id, 'victim' FROM audits
    UNION ALL SELECT server_id, deleted_by_id, 'deleter' FROM audits
), roles (id, name, permissions) AS (
    VALUES (1, 'Muted', ['Read']), (2, 'Member', ['Read', 'Write', 'Delete']),
        (3, 'Admin', ['Read', 'Write', 'Delete', 'Ban_Users', 'Update_Server_Settings'])
)
SELECT s.id AS server_id, s.server_name, u.id AS user_id, u.username,
    m.user_id IS NOT NULL AS is_member, r.name AS has_role, r.permissions,
    count(*) FILTER (part = 'author') AS n_messages,
    count(*) FILTER (part = 'victim') AS n_deleted_of,
    count(*) FILTER (part = 'deleter') AS n_deleted_by
FROM mentions n JOIN servers s ON s.id = n.server_id JOIN users u ON u.id = n.user_id
LEFT JOIN users_in_servers m ON m.server_id = s.id AND m.user_id = u.id
LEFT JOIN roles r ON r.id = m.role_id
GROUP BY ALL
