-- The stored events, and once each delivered event that they lack.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
             THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))
        END AS event_time)
    FROM event_feed
)
SELECT *, 'stored' AS origin FROM shop_events
UNION ALL
SELECT *, 'feed'
FROM (SELECT * EXCLUDE (delivery_id, received_at) FROM feed EXCEPT SELECT * FROM shop_events)
