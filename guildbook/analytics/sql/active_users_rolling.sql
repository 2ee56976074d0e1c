WITH posts AS (
    SELECT user_id, timezone('UTC', sent_at)::DATE AS posted_on,
           min(posted_on) OVER (PARTITION BY user_id) AS first_day
    FROM messages_in_servers
    WHERE user_id IS NOT NULL AND sent_at IS NOT NULL
)
SELECT day,
       count(*) FILTER (posted_on = day) AS n_messages,
       count(DISTINCT user_id) FILTER (posted_on = day) AS active_1d,
       count(DISTINCT user_id) FILTER (posted_on > day - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       count(DISTINCT user_id) FILTER (first_day = day) AS n_new
FROM (SELECT DISTINCT posted_on AS day FROM posts)
JOIN posts ON posted_on BETWEEN day - 27 AND day
GROUP BY day
