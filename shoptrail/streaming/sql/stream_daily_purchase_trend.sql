-- Delivered purchases per UTC day.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
             THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))
        END AS event_time)
    FROM event_feed
)
SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d') AS event_date, count(*) AS purchase_count
FROM feed
WHERE event_type = 'purchase'
GROUP BY ALL
