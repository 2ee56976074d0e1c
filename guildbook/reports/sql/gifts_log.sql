SELECT s.username AS sender, r.username AS receiver, g.gift_type
FROM gifts_transactions g
JOIN users s ON s.id = g.sender_id
JOIN users r ON r.id = g.receiver_id
