WITH edges(user_id, friend_id) AS (
    FROM (SELECT user_1_id, user_2_id FROM friends UNION SELECT user_2_id, user_1_id FROM friends)
    WHERE user_1_id <> user_2_id
      AND user_1_id IN (SELECT id FROM users) AND user_2_id IN (SELECT id FROM users)
), corners AS (
    SELECT x.user_id
    FROM edges x
    JOIN edges y ON y.user_id = x.user_id AND x.friend_id < y.friend_id
    JOIN edges z ON z.user_id = x.friend_id AND z.friend_id = y.friend_id
)
SELECT *, if(n_friends > 1, n_triangles / (n_friends * (n_friends - 1) / 2), NULL) AS clustering
FROM (
    SELECT id AS user_id,
           (SELECT count(*) FROM edges WHERE user_id = u.id) AS n_friends,
           (SELECT count(*) FROM corners WHERE user_id = u.id) AS n_triangles
    FROM users u
)
