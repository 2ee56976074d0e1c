FROM (
    SELECT a.id AS audit_id,
           EXISTS (FROM audit_logs WHERE message_id = a.message_id AND id < a.id) AS repeated,
           EXISTS (FROM messages_in_servers WHERE id = a.message_id AND server_id <> a.server_id)
               AS cross_server,
           NOT EXISTS (
               FROM users_in_servers WHERE user_id = a.deleted_by_id AND server_id = a.server_id
           ) AS non_member
    FROM audit_logs a
)
WHERE repeated OR cross_server OR non_member
