SELECT m.server_id, v.username AS victim, d.username AS deleter, m.message AS message_deleted
FROM audit_logs a
JOIN messages_in_servers m ON m.id = a.message_id
JOIN users v ON v.id = a.deleted_of_id
JOIN users d ON d.id = a.deleted_by_id
WHERE m.server_id IS NOT NULL
