SELECT user_id, count(*) AS n_rows, sum(balance)::DECIMAL(18, 2) AS total_balance,
       min(id) AS first_id
FROM points_balance
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) > 1
