WITH resolved AS (
    SELECT DISTINCT seq, u.id AS user_id, s.id AS server_id,
           if('role_id' IN column_list, role_id, 2) AS role_id,
           (NOT u.verified AND s.security_level = 'Level 2') IS TRUE AS barred
    FROM row_writes w
    LEFT JOIN users u ON u.username = w.username
    LEFT JOIN servers s ON s.server_name = w.server_name
    WHERE kind = 'join'
), judged AS (
    SELECT *, CASE
        WHEN barred THEN 'unverified'
        WHEN user_id IS NULL OR server_id IS NULL THEN 'not_null'
        WHEN EXISTS (FROM users_in_servers WHERE user_id = r.user_id AND server_id = r.server_id)
          OR EXISTS (FROM resolved WHERE user_id = r.user_id AND server_id = r.server_id
                     AND seq < r.seq AND coalesce(role_id, 2) IN (1, 2, 3)) THEN 'duplicate_key'
        WHEN role_id NOT IN (1, 2, 3) THEN 'foreign_key'
    END AS reason
    FROM resolved r
)
SELECT seq, user_id, server_id, role_id,
       CASE WHEN reason IS NULL THEN 'accepted' WHEN barred THEN 'skipped' ELSE 'rejected' END
           AS outcome,
       reason
FROM judged
