SELECT m.id AS message_id, m.server_id, count(a.id) AS n_audit_rows, CASE
    WHEN is_deleted AND n_audit_rows = 0 THEN 'unaudited'
    WHEN is_deleted AND n_audit_rows > 1 THEN 'audited_repeatedly'
    WHEN NOT is_deleted AND n_audit_rows > 0 THEN 'still_visible'
END AS problem
FROM messages_in_servers m
LEFT JOIN audit_logs a ON a.message_id = m.id
GROUP BY m.id, m.server_id, is_deleted
HAVING problem IS NOT NULL
