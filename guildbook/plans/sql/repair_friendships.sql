SELECT (SELECT max(id) FROM friends) + row_number() OVER (ORDER BY f.user_2_id, f.user_1_id) AS id,
       f.user_2_id AS user_1_id, f.user_1_id AS user_2_id
FROM friends f
WHERE f.user_1_id IN (SELECT id FROM users) AND f.user_2_id IN (SELECT id FROM users)
  AND NOT EXISTS (FROM friends r WHERE r.user_1_id = f.user_2_id AND r.user_2_id = f.user_1_id)
