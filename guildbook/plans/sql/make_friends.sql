WITH calls AS (
    SELECT DISTINCT seq, user_id, other_id,
           user_id IN (SELECT id FROM users) AND other_id IN (SELECT id FROM users) AS both_exist
    FROM procedure_calls
    WHERE kind = 'friend'
), judged AS (
    SELECT *, CASE
        WHEN user_id = other_id THEN 'self_friend'
        WHEN user_id IS NULL OR other_id IS NULL THEN 'not_null'
        WHEN EXISTS (FROM friends WHERE user_1_id = user_id AND user_2_id = other_id)
          OR EXISTS (FROM friends WHERE user_2_id = user_id AND user_1_id = other_id)
            THEN 'duplicate_key'
        WHEN NOT both_exist THEN 'foreign_key'
        WHEN seq > min(seq) OVER (PARTITION BY list_sort([user_id, other_id])) THEN 'duplicate_key'
    END AS reason
    FROM calls
), stored AS (
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM friends) + 2 * row_number() OVER (ORDER BY seq) AS id
    FROM judged
    WHERE reason IS NULL
)
SELECT seq, user_id, other_id, if(reason IS NULL, 'accepted', 'rejected') AS outcome, reason,
       id - 1 AS forward_id, id AS reverse_id
FROM judged LEFT JOIN stored USING (seq)
