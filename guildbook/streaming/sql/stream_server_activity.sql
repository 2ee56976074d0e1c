SELECT server_id, timezone('UTC', date_trunc('hour', timezone('UTC', sent_at))) AS hour_start,
       count(*) AS n_messages, count(DISTINCT user_id) AS n_posters,
       count(attachment) AS n_attachments
FROM messages_in_servers
WHERE server_id IS NOT NULL AND sent_at IS NOT NULL
GROUP BY ALL
