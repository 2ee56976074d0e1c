WITH edges(user_id, friend_id) AS (
    FROM (SELECT user_1_id, user_2_id FROM friends UNION SELECT user_2_id, user_1_id FROM friends)
    WHERE user_1_id <> user_2_id
      AND user_1_id IN (SELECT id FROM users) AND user_2_id IN (SELECT id FROM users)
)
SELECT mine.user_id,
       (row_number() OVER (PARTITION BY mine.user_id ORDER BY count(*) DESC, theirs.user_id))
           ::INTEGER AS rank,
       theirs.user_id AS candidate_id, count(*) AS n_mutual
FROM edges mine
JOIN edges theirs USING (friend_id)
WHERE mine.user_id <> theirs.user_id
  AND NOT EXISTS (FROM edges WHERE user_id = mine.user_id AND friend_id = theirs.user_id)
GROUP BY mine.user_id, theirs.user_id
QUALIFY rank <= 5
