-- Each weekly cohort's active users and buyers in later weeks.
WITH weekly AS (
    SELECT user_id, event_type, date_trunc('week', timezone('UTC', event_time))::DATE AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort
    FROM shop_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), cohorts AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM weekly GROUP BY ALL
)
SELECT cohort::VARCHAR AS cohort_week, ((monday - cohort) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       active_users / cohort_size AS retention
FROM weekly JOIN cohorts USING (cohort)
GROUP BY cohort, monday, cohort_size
