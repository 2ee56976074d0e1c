WITH RECURSIVE transfers AS (
    FROM points_transactions WHERE sender_id <> receiver_id
), tainted AS (
    FROM transfers WHERE sender_id IN (SELECT id FROM users WHERE NOT verified)
    UNION
    SELECT later.*
    FROM tainted JOIN transfers later
        ON later.sender_id = tainted.receiver_id AND later.id > tainted.id
)
SELECT receiver_id AS user_id, min(id) AS first_transaction_id, arg_min(sender_id, id) AS from_id,
       count(*) AS n_tainted, sum(amount_sent)::DECIMAL(18, 2) AS tainted_points
FROM tainted
GROUP BY receiver_id
