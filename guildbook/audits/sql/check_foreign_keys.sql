WITH prices(gift_type, price) AS (
    VALUES ('earplugs', 30), ('headphones', 150), ('dim lights', 30), ('fidget spinners', 50),
           ('weighted blanket', 250), ('fragrance', 300)
), parents(parent, value) AS (
    SELECT 'users', id::VARCHAR FROM users
    UNION ALL SELECT 'server_id', id FROM servers
    UNION ALL SELECT 'message_id', id FROM messages_in_servers
    UNION ALL SELECT 'role_id', unnest([1, 2, 3])
    UNION ALL SELECT 'gift_type', gift_type FROM prices
), declared(table_name, columns) AS (
    VALUES ('users_in_servers', ['user_id', 'server_id', 'role_id']),
           ('messages_in_servers', ['user_id', 'server_id']),
           ('audit_logs', ['message_id', 'deleted_of_id', 'deleted_by_id', 'server_id']),
           ('messages_in_dms', ['author_id', 'receiver_id']),
           ('friends', ['user_1_id', 'user_2_id']),
           ('points_balance', ['user_id']),
           ('points_transactions', ['sender_id', 'receiver_id']),
           ('gifts_transactions', ['sender_id', 'receiver_id', 'gift_type'])
), stored(table_name, row_values) AS (
    SELECT 'gifts_transactions', [sender_id::VARCHAR, receiver_id::VARCHAR, gift_type]
    FROM gifts_transactions
    UNION ALL SELECT 'users_in_servers', [user_id, server_id, role_id] FROM users_in_servers
    UNION ALL SELECT 'messages_in_servers', [user_id, server_id] FROM messages_in_servers
    UNION ALL SELECT 'messages_in_dms', [author_id, receiver_id] FROM messages_in_dms
    UNION ALL SELECT 'friends', [user_1_id, user_2_id] FROM friends
    UNION ALL SELECT 'points_balance', [user_id] FROM points_balance
    UNION ALL SELECT 'points_transactions', [sender_id, receiver_id] FROM points_transactions
    UNION ALL
    SELECT 'audit_logs', [message_id, deleted_of_id, deleted_by_id, server_id] FROM audit_logs
), cells AS (
    SELECT *, value IS NOT NULL AND NOT EXISTS (
        FROM parents p
        WHERE p.value = c.value AND parent = if(
            column_name IN ('server_id', 'message_id', 'role_id', 'gift_type'), column_name, 'users'
        )
    ) AS fails
    FROM (
        SELECT table_name, unnest(columns) AS column_name, unnest(row_values) AS value
        FROM declared JOIN stored USING (table_name)
    ) c
)
SELECT table_name, column_name, count(fails) AS n_rows, count(fails) - count(value) AS n_null,
       count(*) FILTER (fails) AS n_orphans, count(DISTINCT value) FILTER (fails) AS n_missing_keys
FROM (SELECT table_name, unnest(columns) AS column_name FROM declared)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
