WITH moderators AS (
    SELECT server_id, deleted_by_id, count(*) AS n_deletions,
           count(DISTINCT message_id) AS n_messages,
           count(*) FILTER (deleted_of_id = deleted_by_id) AS n_own,
           count(DISTINCT deleted_of_id) FILTER (deleted_of_id <> deleted_by_id) AS n_targets
    FROM audit_logs
    WHERE server_id IS NOT NULL AND deleted_by_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.server_id, m.deleted_by_id, r.role_id, n_deletions, n_messages, n_own, n_targets, (
    SELECT deleted_of_id FROM audit_logs
    WHERE server_id = m.server_id AND deleted_by_id = m.deleted_by_id
      AND deleted_of_id <> deleted_by_id
    GROUP BY deleted_of_id
    ORDER BY count(*) DESC, deleted_of_id
    LIMIT 1
) AS top_target_id
FROM moderators m
LEFT JOIN users_in_servers r ON r.server_id = m.server_id AND r.user_id = m.deleted_by_id
