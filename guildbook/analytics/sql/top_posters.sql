SELECT server_id,
       (row_number() OVER (PARTITION BY server_id ORDER BY count(*) DESC, user_id))::INTEGER
           AS rank,
       user_id, username, count(*) AS n_messages,
       count(*) / sum(count(*)) OVER (PARTITION BY server_id) AS share
FROM messages_in_servers m
JOIN users u ON u.id = m.user_id
WHERE NOT is_deleted AND server_id IN (SELECT id FROM servers)
GROUP BY server_id, user_id, username
QUALIFY rank <= 10
