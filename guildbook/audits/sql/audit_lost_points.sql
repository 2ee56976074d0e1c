SELECT sender_id AS user_id, count(*) AS n_transfers,
       sum(amount_sent)::DECIMAL(18, 2) AS points_lost, max(id) AS last_id
FROM points_transactions
WHERE sender_id IS NOT NULL AND NOT EXISTS (FROM points_balance b WHERE b.user_id = receiver_id)
GROUP BY sender_id
