WITH judged AS (
    SELECT DISTINCT seq, user_id, amount, CASE
        WHEN abs(round(amount, 2)) > 999999.99 THEN 'numeric_overflow'
        WHEN user_id IN (SELECT id FROM users WHERE NOT verified) THEN 'unverified'
        WHEN amount IS NULL THEN 'not_null'
        WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users) THEN 'foreign_key'
    END AS reason
    FROM procedure_calls
    WHERE kind = 'open'
), stored AS (
    SELECT seq, round(amount, 2)::DECIMAL(8, 2) AS balance,
           (SELECT coalesce(max(id), 0) FROM points_balance) + row_number() OVER (ORDER BY seq)
               AS balance_id
    FROM judged
    WHERE reason IS NULL
)
SELECT seq, user_id, if(reason IS NULL, 'accepted', 'rejected') AS outcome, reason,
       balance_id, balance
FROM judged LEFT JOIN stored USING (seq)
