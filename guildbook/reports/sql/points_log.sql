SELECT s.username AS sender, r.username AS receiver, t.amount_sent
FROM points_transactions t
JOIN users s ON s.id = t.sender_id
JOIN users r ON r.id = t.receiver_id
