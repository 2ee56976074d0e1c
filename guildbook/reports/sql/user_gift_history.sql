WITH prices(gift_type, price) AS (
    VALUES ('earplugs', 30), ('headphones', 150), ('dim lights', 30), ('fidget spinners', 50),
           ('weighted blanket', 250), ('fragrance', 300)
)
SELECT g.sender_id AS user_id, s.username AS sender_name, r.username AS receiver_name,
       gift_type, price::DECIMAL(7, 2) AS gift_price
FROM gifts_transactions g
JOIN prices USING (gift_type)
JOIN users r ON r.id = g.receiver_id
LEFT JOIN users s ON s.id = g.sender_id
WHERE g.sender_id IS NOT NULL
