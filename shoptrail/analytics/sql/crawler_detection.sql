-- Each user's busiest 60 seconds.
WITH paced AS (
    SELECT user_id, event_type,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time)
                          RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS next_minute
    FROM shop_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       max(next_minute) AS peak_per_minute,
       peak_per_minute >= 20 AND purchase_count = 0 AS is_crawler
FROM paced
GROUP BY user_id
