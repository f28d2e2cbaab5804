-- Stored and delivered events per day, type and product.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
             THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))
        END AS event_time)
    FROM event_feed
)
SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d') AS event_date, event_type, product_id,
       count(*) AS event_count
FROM (SELECT * FROM shop_events UNION ALL BY NAME SELECT * FROM feed)
GROUP BY ALL
