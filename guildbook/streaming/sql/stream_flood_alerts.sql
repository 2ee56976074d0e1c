SELECT server_id, user_id, date_trunc('minute', sent_at) AS minute_start, count(*) AS n_messages
FROM messages_in_servers
WHERE server_id IS NOT NULL AND user_id IS NOT NULL AND sent_at IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 8
