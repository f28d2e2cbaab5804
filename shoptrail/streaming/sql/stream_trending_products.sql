-- The ten busiest products of each six-hour window.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
             THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))
        END AS event_time)
    FROM event_feed
), windowed AS (
    SELECT product_id,
           to_timestamp(3600 * (floor(epoch(event_time) / 3600) - unnest(range(6)))) AS window_start
    FROM feed
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT window_start,
       row_number() OVER (
           PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INT AS row_no,
       product_id, count(*) AS interaction_count
FROM windowed
GROUP BY window_start, product_id
QUALIFY row_no <= 10
