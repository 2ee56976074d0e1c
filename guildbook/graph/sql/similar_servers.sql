WITH rosters AS (
    SELECT *, count(*) OVER (PARTITION BY server_id) AS size FROM users_in_servers
), pairs AS (
    SELECT x.server_id, y.server_id AS other_server_id, count(*) AS n_shared,
           count(*) / (x.size + y.size - count(*)) AS similarity
    FROM rosters x JOIN rosters y ON x.user_id = y.user_id AND x.server_id <> y.server_id
    GROUP BY x.server_id, y.server_id, x.size, y.size
)
SELECT server_id,
       (row_number() OVER (PARTITION BY server_id ORDER BY similarity DESC, other_server_id))
           ::INTEGER AS rank,
       other_server_id, n_shared, similarity
FROM pairs
QUALIFY rank <= 5
