-- Each user's visits in the whole feed.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
             THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))
        END AS event_time)
    FROM event_feed
), paused AS (
    SELECT user_id, event_time, event_type,
           epoch_us(event_time) - epoch_us(
               lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) AS pause
    FROM feed
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(CASE WHEN pause > 1800000000 THEN 1 END)
                      OVER (PARTITION BY user_id ORDER BY event_time) AS visit_no
    FROM paused
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM numbered
GROUP BY user_id, visit_no
