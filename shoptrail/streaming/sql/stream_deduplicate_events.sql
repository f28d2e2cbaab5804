-- Each different timed event of the feed.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
             THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))
        END AS event_time)
    FROM event_feed
)
SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM feed WHERE event_time IS NOT NULL
