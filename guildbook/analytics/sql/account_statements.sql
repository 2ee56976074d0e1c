WITH entries(transaction_id, direction, user_id, counterparty_id, amount) AS (
    SELECT id, 'out', sender_id, receiver_id, -amount_sent FROM points_transactions
    UNION ALL
    SELECT id, 'in', receiver_id, sender_id, amount_sent FROM points_transactions
)
SELECT *, (sum(amount) OVER (PARTITION BY user_id ORDER BY transaction_id, direction DESC))
              ::DECIMAL(18, 2) AS running_net
FROM entries
WHERE user_id IS NOT NULL
