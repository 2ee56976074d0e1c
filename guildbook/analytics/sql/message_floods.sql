WITH loads AS (
    SELECT server_id, user_id, sent_at, count(*) OVER (
        PARTITION BY server_id, user_id ORDER BY epoch_us(sent_at)
        RANGE BETWEEN 10000000 PRECEDING AND CURRENT ROW
    ) AS n
    FROM messages_in_servers
    WHERE server_id IS NOT NULL AND user_id IS NOT NULL AND sent_at IS NOT NULL
)
SELECT server_id, user_id, max(n) AS peak_load, count(*) AS n_flood_messages,
       min(sent_at) AS first_flood_at, role_id
FROM loads LEFT JOIN users_in_servers USING (server_id, user_id)
WHERE n >= 5
GROUP BY ALL
