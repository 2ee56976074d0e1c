WITH judged AS (
    SELECT DISTINCT seq, user_id, receiver_id, message, attachment, CASE
        WHEN length(rtrim(message, ' ')) > 2000 OR length(rtrim(attachment, ' ')) > 255
            THEN 'too_long'
        WHEN message IS NULL THEN 'not_null'
        WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
          OR receiver_id IS NOT NULL AND receiver_id NOT IN (SELECT id FROM users)
            THEN 'foreign_key'
    END AS reason
    FROM row_writes
    WHERE kind = 'dm'
), stored AS (
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM messages_in_dms) + row_number() OVER (ORDER BY seq)
               AS id,
           user_id AS author_id, receiver_id,
           left(message, 2000) AS message, left(attachment, 255) AS attachment
    FROM judged
    WHERE reason IS NULL
)
SELECT seq, if(reason IS NULL, 'accepted', 'rejected') AS outcome, reason, stored.* EXCLUDE (seq)
FROM judged LEFT JOIN stored USING (seq)
