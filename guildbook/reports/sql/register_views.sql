WITH transfers AS (
    FROM points_transactions
    WHERE sender_id IN (SELECT id FROM users) AND receiver_id IN (SELECT id FROM users)
), gifts AS (
    FROM gifts_transactions
    WHERE sender_id IN (SELECT id FROM users) AND receiver_id IN (SELECT id FROM users)
), figures AS (
    SELECT username,
           (SELECT count(*) FROM messages_in_servers
            WHERE user_id = u.id AND NOT is_deleted
              AND server_id IN (SELECT id FROM servers)) AS n_messages,
           (SELECT sum(amount_sent) FROM transfers WHERE sender_id = u.id) AS sent,
           (SELECT sum(amount_sent) FROM transfers WHERE receiver_id = u.id) AS received,
           (SELECT count(*) FROM gifts WHERE sender_id = u.id) AS gifts_sent,
           (SELECT count(*) FROM gifts WHERE receiver_id = u.id) AS gifts_received,
           (SELECT sum(balance) FROM points_balance WHERE user_id = u.id) AS held
    FROM users u
)
SELECT username, n_messages,
       coalesce(sent, 0)::DECIMAL(18, 2) AS points_sent,
       coalesce(received, 0)::DECIMAL(18, 2) AS points_received,
       gifts_sent, gifts_received, held::DECIMAL(18, 2) AS balance
FROM figures
WHERE n_messages + gifts_sent + gifts_received > 0 OR coalesce(sent, received, held) IS NOT NULL
