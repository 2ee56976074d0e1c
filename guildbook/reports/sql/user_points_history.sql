SELECT t.sender_id AS user_id, s.username AS sender_name, r.username AS receiver_name, t.amount_sent
FROM points_transactions t
JOIN users r ON r.id = t.receiver_id
LEFT JOIN users s ON s.id = t.sender_id
WHERE t.sender_id IS NOT NULL
