WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', timezone('UTC', sent_at))::DATE AS week
    FROM messages_in_servers
    WHERE user_id IS NOT NULL AND sent_at IS NOT NULL
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS n_active,
       cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_size
