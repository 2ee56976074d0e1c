SELECT f.user_1_id AS user_id, u.username AS friends_name
FROM friends f
JOIN users u ON u.id = f.user_2_id
