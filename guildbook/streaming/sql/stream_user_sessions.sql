WITH marked AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (
        PARTITION BY user_id ORDER BY sent_at
    ) > 1800000000 AS resumes
    FROM messages_in_servers
    WHERE user_id IS NOT NULL AND sent_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY user_id ORDER BY sent_at) AS number
    FROM marked
)
SELECT user_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_messages,
       count(DISTINCT server_id) AS n_servers
FROM numbered
GROUP BY user_id, number
