WITH legs AS (
    SELECT sender_id, receiver_id, count(*) AS n, sum(amount_sent) AS points
    FROM points_transactions
    WHERE sender_id <> receiver_id
    GROUP BY ALL
)
SELECT a.sender_id AS user_a, b.sender_id AS user_b, c.sender_id AS user_c,
       a.n + b.n + c.n AS n_transfers,
       least(a.points, b.points, c.points)::DECIMAL(18, 2) AS circulated
FROM legs a
JOIN legs b ON b.sender_id = a.receiver_id
JOIN legs c ON c.sender_id = b.receiver_id AND c.receiver_id = a.sender_id
WHERE a.sender_id < b.sender_id AND a.sender_id < c.sender_id
