SELECT date_trunc('month', timezone('UTC', sent_at))::DATE AS month, server_id,
       count(*) AS n_messages, count(*) FILTER (is_deleted) AS n_deleted,
       sum(length(message))::BIGINT AS n_chars, min(id) AS min_id, max(id) AS max_id
FROM messages_in_servers
GROUP BY ALL
