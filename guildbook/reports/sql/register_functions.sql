WITH prices(gift_type, price) AS (
    VALUES ('earplugs', 30), ('headphones', 150), ('dim lights', 30), ('fidget spinners', 50),
           ('weighted blanket', 250), ('fragrance', 300)
), returned(function_name, argument_id) AS (
    SELECT 'user_friends', user_1_id FROM friends WHERE user_2_id IN (SELECT id FROM users)
    UNION ALL
    SELECT 'user_servers', user_id FROM users_in_servers
    WHERE role_id IN (1, 2, 3) AND server_id IN (SELECT id FROM servers)
    UNION ALL
    SELECT 'user_points_history', sender_id FROM points_transactions
    WHERE receiver_id IN (SELECT id FROM users)
    UNION ALL
    SELECT 'user_gift_history', sender_id FROM gifts_transactions JOIN prices USING (gift_type)
    WHERE receiver_id IN (SELECT id FROM users)
    UNION ALL
    SELECT 'server_members', server_id FROM users_in_servers
    WHERE role_id IN (1, 2, 3) AND user_id IN (SELECT id FROM users)
    UNION ALL
    SELECT 'audit_report', m.server_id
    FROM audit_logs a JOIN messages_in_servers m ON m.id = a.message_id
    WHERE deleted_of_id IN (SELECT id FROM users) AND deleted_by_id IN (SELECT id FROM users)
), calls(function_name, argument_id) AS (
    SELECT unnest(['user_friends', 'user_servers', 'user_points_history', 'user_gift_history']), id
    FROM users
    UNION ALL
    SELECT unnest(['server_members', 'audit_report']), id FROM servers
)
SELECT function_name, argument_id, count(returned.argument_id) AS n_rows
FROM calls LEFT JOIN returned USING (function_name, argument_id)
GROUP BY ALL
