SELECT DISTINCT seq, message_id, m.server_id,
       (epoch_us(received_at) - epoch_us(sent_at)) // 1000000 AS delay_seconds,
       (c.user_id = m.user_id) IS TRUE AS by_author
FROM procedure_calls c
JOIN messages_in_servers m ON m.id = c.message_id
WHERE kind = 'delete' AND received_at BETWEEN sent_at AND sent_at + INTERVAL 72 HOURS
