WITH prices(gift_type, price) AS (
    VALUES ('earplugs', 30), ('headphones', 150), ('dim lights', 30), ('fidget spinners', 50),
           ('weighted blanket', 250), ('fragrance', 300)
), known_users AS (
    SELECT id FROM users
), messages AS (
    SELECT id, user_id NOT IN (FROM known_users) AND user_id IS NOT NULL
               OR server_id NOT IN (SELECT id FROM servers) AND server_id IS NOT NULL AS bad
    FROM messages_in_servers
), judged(table_name, user_a, user_b, server_id, bad) AS (
    SELECT 'users', NULL, NULL, NULL, false FROM users
    UNION ALL SELECT 'servers', NULL, NULL, NULL, false FROM servers
    UNION ALL SELECT 'roles', NULL, NULL, NULL, false FROM range(3)
    UNION ALL SELECT 'gift_inventory', NULL, NULL, NULL, false FROM prices
    UNION ALL SELECT 'messages_in_servers', NULL, NULL, NULL, bad FROM messages
    UNION ALL SELECT 'messages_in_dms', author_id, receiver_id, NULL, false FROM messages_in_dms
    UNION ALL SELECT 'friends', user_1_id, user_2_id, NULL, false FROM friends
    UNION ALL SELECT 'points_balance', user_id, NULL, NULL, false FROM points_balance
    UNION ALL
    SELECT 'points_transactions', sender_id, receiver_id, NULL, false FROM points_transactions
    UNION ALL
    SELECT 'users_in_servers', user_id, NULL, server_id, role_id NOT IN (1, 2, 3)
    FROM users_in_servers
    UNION ALL
    SELECT 'gifts_transactions', sender_id, receiver_id, NULL,
           gift_type NOT IN (SELECT gift_type FROM prices)
    FROM gifts_transactions
    UNION ALL
    SELECT 'audit_logs', deleted_of_id, deleted_by_id, server_id,
           message_id IS NOT NULL
           AND message_id NOT IN (SELECT id FROM messages WHERE bad IS NOT TRUE)
    FROM audit_logs
), counted AS (
    SELECT table_name, count(*) AS n_read,
           count(*) FILTER (
               bad OR user_a IS NOT NULL AND user_a NOT IN (FROM known_users)
               OR user_b IS NOT NULL AND user_b NOT IN (FROM known_users)
               OR server_id IS NOT NULL AND server_id NOT IN (SELECT id FROM servers)
           ) AS n_bad
    FROM judged
    GROUP BY table_name
)
SELECT table_name, coalesce(n_read, 0) AS n_read, coalesce(n_bad, 0) AS n_quarantined,
       coalesce(n_read - n_bad, 0) AS n_written
FROM unnest([
    'users', 'servers', 'roles', 'gift_inventory', 'messages_in_servers', 'messages_in_dms',
    'friends', 'points_balance', 'points_transactions', 'users_in_servers', 'gifts_transactions',
    'audit_logs'
]) t(table_name)
LEFT JOIN counted USING (table_name)
