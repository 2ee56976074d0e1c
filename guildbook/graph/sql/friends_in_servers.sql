SELECT mine.user_id, mine.server_id, count(theirs.user_id) AS n_friends_here,
       count(*) FILTER (theirs.role_id = 3) AS n_admin_friends
FROM users_in_servers mine
LEFT JOIN friends f ON f.user_1_id = mine.user_id AND f.user_2_id <> mine.user_id
LEFT JOIN users_in_servers theirs
    ON theirs.user_id = f.user_2_id AND theirs.server_id = mine.server_id
GROUP BY ALL
