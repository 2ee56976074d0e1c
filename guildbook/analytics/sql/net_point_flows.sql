WITH pairs AS (
    SELECT least(sender_id, receiver_id) AS user_a, greatest(sender_id, receiver_id) AS user_b,
           count(*) AS n_transfers,
           sum(if(sender_id < receiver_id, amount_sent, 0))::DECIMAL(18, 2) AS a_to_b,
           sum(if(sender_id > receiver_id, amount_sent, 0))::DECIMAL(18, 2) AS b_to_a
    FROM points_transactions
    WHERE sender_id <> receiver_id
    GROUP BY ALL
)
SELECT *, (a_to_b - b_to_a)::DECIMAL(18, 2) AS net,
       EXISTS (FROM friends WHERE user_1_id = user_a AND user_2_id = user_b)
       OR EXISTS (FROM friends WHERE user_1_id = user_b AND user_2_id = user_a) AS are_friends
FROM pairs
