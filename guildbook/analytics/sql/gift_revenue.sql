WITH prices(gift_type, price) AS (
    VALUES ('earplugs', 30), ('headphones', 150), ('dim lights', 30), ('fidget spinners', 50),
           ('weighted blanket', 250), ('fragrance', 300)
)
SELECT ['type_badge', 'type', 'badge', 'total'][grouping(gift_type, badge) + 1] AS level,
       gift_type, badge, count(*) AS n_gifts, count(DISTINCT sender_id) AS n_senders,
       sum(price)::DECIMAL(18, 2) AS points_spent
FROM gifts_transactions g
JOIN prices USING (gift_type)
LEFT JOIN users u ON u.id = g.sender_id
GROUP BY CUBE (gift_type, badge)
HAVING count(*) > 0
