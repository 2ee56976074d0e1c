WITH sides(user_id, partner_id, id, message, received) AS (
    SELECT author_id, receiver_id, id, message, false FROM messages_in_dms
    UNION ALL
    SELECT receiver_id, author_id, id, message, true FROM messages_in_dms
)
SELECT user_id, partner_id,
       count(*) FILTER (NOT received) AS n_sent, count(*) FILTER (received) AS n_received,
       max(id) AS last_id, arg_max(message, id) AS last_message,
       arg_max(received, id) AS awaiting_reply,
       EXISTS (FROM friends WHERE user_1_id = user_id AND user_2_id = partner_id) AS is_friend
FROM sides
WHERE user_id <> partner_id
GROUP BY user_id, partner_id
