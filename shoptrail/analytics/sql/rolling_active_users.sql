-- Active and new users for every calendar day.
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT timezone('UTC', event_time)::DATE AS day FROM shop_events)
), active AS (
    SELECT DISTINCT user_id, timezone('UTC', event_time)::DATE AS seen,
           min(seen) OVER (PARTITION BY user_id) AS first_seen
    FROM shop_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT day::VARCHAR AS event_date,
       count(DISTINCT user_id) FILTER (seen = day) AS users_1d,
       count(DISTINCT user_id) FILTER (seen > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_seen = day) AS new_users
FROM calendar LEFT JOIN active ON seen BETWEEN day - 27 AND day
GROUP BY day
