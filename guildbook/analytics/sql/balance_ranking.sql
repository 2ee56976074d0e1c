WITH holders AS (
    SELECT user_id, username, sum(balance)::DECIMAL(18, 2) AS balance
    FROM points_balance b JOIN users u ON u.id = b.user_id
    GROUP BY ALL
)
SELECT *, rank() OVER richer AS rank, count(*) OVER richer / count(*) OVER () AS top_share,
       (sum(balance) OVER richer)::DECIMAL(18, 2) AS points_at_or_above
FROM holders
WINDOW richer AS (ORDER BY balance DESC)
