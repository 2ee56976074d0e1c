WITH requested(table_name, seq, asked) AS (
    SELECT 'users', seq, username FROM row_writes WHERE kind = 'signup'
    UNION
    SELECT 'servers', seq, server_name FROM row_writes WHERE kind = 'new_server'
), stored(table_name, name, stored_id) AS (
    SELECT 'users', username, id FROM users
    UNION ALL
    SELECT 'servers', server_name, id FROM servers
)
SELECT table_name, name, stored_id, count(*) AS n_requests, min(seq) AS first_seq
FROM (SELECT *, if(length(rtrim(asked, ' ')) > 24, asked, left(asked, 24)) AS name FROM requested)
LEFT JOIN stored USING (table_name, name)
WHERE name IS NOT NULL
GROUP BY ALL
HAVING stored_id IS NOT NULL OR count(*) > 1
