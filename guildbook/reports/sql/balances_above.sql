SELECT u.username, b.balance
FROM points_balance b
JOIN users u ON u.id = b.user_id
WHERE b.balance > 3000
