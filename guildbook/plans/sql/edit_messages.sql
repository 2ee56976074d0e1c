WITH edits AS (
    SELECT DISTINCT *, (
        'message' IN column_list AND (message IS NULL OR length(rtrim(message, ' ')) > 2000)
        OR 'attachment' IN column_list AND length(rtrim(attachment, ' ')) > 255
    ) IS NOT TRUE AS ok
    FROM row_writes
    WHERE kind = 'edit_message'
)
SELECT m.id,
       coalesce(arg_max([left(e.message, 2000)], seq)
           FILTER (ok AND 'message' IN column_list), [m.message])[1] AS message,
       coalesce(arg_max([left(e.attachment, 255)], seq)
           FILTER (ok AND 'attachment' IN column_list), [m.attachment])[1] AS attachment,
       m.sent_at, m.is_deleted,
       count(*) FILTER (ok) AS n_accepted, count(*) FILTER (NOT ok) AS n_rejected
FROM messages_in_servers m
JOIN edits e ON e.message_id = m.id
GROUP BY m.id, m.message, m.attachment, m.sent_at, m.is_deleted
