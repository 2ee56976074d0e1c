WITH judged AS (
    SELECT DISTINCT seq, user_id, server_id, message, attachment,
           if('sent_at' IN column_list, sent_at, received_at) AS sent_at, CASE
        WHEN length(rtrim(message, ' ')) > 2000 OR length(rtrim(attachment, ' ')) > 255
            THEN 'too_long'
        WHEN message IS NULL THEN 'not_null'
        WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
          OR server_id IS NOT NULL AND server_id NOT IN (SELECT id FROM servers) THEN 'foreign_key'
    END AS reason
    FROM row_writes
    WHERE kind = 'post'
), stored AS (
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM messages_in_servers) + row_number() OVER (ORDER BY seq)
               AS id,
           user_id, server_id, left(message, 2000) AS message, left(attachment, 255) AS attachment,
           date_trunc('second', sent_at + INTERVAL 500 MILLISECONDS) AS sent_at
    FROM judged
    WHERE reason IS NULL
)
SELECT seq, if(reason IS NULL, 'accepted', 'rejected') AS outcome, reason, stored.* EXCLUDE (seq)
FROM judged LEFT JOIN stored USING (seq)
