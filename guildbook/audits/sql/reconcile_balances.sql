WITH prices(gift_type, price) AS (
    VALUES ('earplugs', 30), ('headphones', 150), ('dim lights', 30), ('fidget spinners', 50),
           ('weighted blanket', 250), ('fragrance', 300)
), legs(user_id, due, held) AS (
    SELECT user_id, coalesce(opened_with, 0), balance FROM points_balance
    UNION ALL SELECT receiver_id, amount_sent, 0 FROM points_transactions
    UNION ALL SELECT sender_id, -amount_sent, 0 FROM points_transactions
    UNION ALL
    SELECT sender_id, -coalesce(price, 0), 0
    FROM gifts_transactions LEFT JOIN prices USING (gift_type)
)
SELECT user_id, sum(due)::DECIMAL(18, 2) AS expected, sum(held)::DECIMAL(18, 2) AS actual,
       sum(held - due)::DECIMAL(18, 2) AS difference
FROM legs
WHERE user_id IS NOT NULL
GROUP BY user_id
