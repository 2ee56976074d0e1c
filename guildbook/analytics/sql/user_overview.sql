SELECT u.id AS user_id, u.username,
    (SELECT count(*) FROM friends WHERE user_1_id = u.id) AS n_friends,
    (SELECT count(*) FROM users_in_servers WHERE user_id = u.id) AS n_servers,
    (SELECT count(*) FROM messages_in_servers WHERE user_id = u.id AND NOT is_deleted)
        AS n_messages,
    (SELECT count(*) FROM messages_in_servers WHERE user_id = u.id AND is_deleted) AS n_deleted,
    (SELECT count(*) FROM messages_in_dms WHERE author_id = u.id) AS n_dms_sent,
    coalesce((SELECT sum(amount_sent) FROM points_transactions WHERE sender_id = u.id), 0)
        ::DECIMAL(18, 2) AS points_sent,
    coalesce((SELECT sum(amount_sent) FROM points_transactions WHERE receiver_id = u.id), 0)
        ::DECIMAL(18, 2) AS points_received,
    (SELECT count(*) FROM gifts_transactions WHERE sender_id = u.id) AS gifts_sent,
    (SELECT count(*) FROM gifts_transactions WHERE receiver_id = u.id) AS gifts_received,
    (SELECT sum(balance) FROM points_balance WHERE user_id = u.id)::DECIMAL(18, 2) AS balance
FROM users u
