SELECT user_1_id, user_2_id, id AS edge_id,
       user_1_id IN (SELECT id FROM users) AND user_2_id IN (SELECT id FROM users) AS repairable
FROM friends f
WHERE NOT EXISTS (FROM friends WHERE user_1_id = f.user_2_id AND user_2_id = f.user_1_id)
