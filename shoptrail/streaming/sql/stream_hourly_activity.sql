-- On-time and late deliveries per hour and event type.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
             THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))
        END AS event_time)
    FROM event_feed
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start, event_type,
       count(*) FILTER (received_at <= event_time + INTERVAL 1 HOUR) AS on_time_count,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_count
FROM feed
WHERE event_time IS NOT NULL
GROUP BY ALL
