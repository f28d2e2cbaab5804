-- Stored and delivered events per day.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
             THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))
        END AS event_time)
    FROM event_feed
), days AS (
    SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d') AS event_date,
           count(*) - count(delivery_id) AS rows_before,
           count(delivery_id) AS rows_added,
           count(*) AS rows_after
    FROM (SELECT * FROM shop_events UNION ALL BY NAME SELECT * FROM feed)
    GROUP BY ALL
)
SELECT *, CASE WHEN rows_before = 0 THEN 'created' WHEN rows_added = 0 THEN 'untouched'
               ELSE 'extended' END AS change
FROM days
