-- Deliveries and repeats per day of arrival and band of delay.
WITH timed AS (
    SELECT received_at,
           CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
                THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))
           END AS happened_at,
           (epoch_us(received_at) - epoch_us(happened_at)) / 1e6 AS delay,
           row_number() OVER (
               PARTITION BY event_time, event_type, product_id, category_id, category_code, brand,
                            price, user_id, user_session
               ORDER BY received_at, delivery_id) > 1 AS is_repeat
    FROM event_feed
)
SELECT strftime(timezone('UTC', received_at), '%Y-%m-%d') AS received_date,
       CASE WHEN delay IS NULL THEN 'untimed' WHEN delay < 0 THEN 'early'
            WHEN delay < 60 THEN 'under_1m' WHEN delay < 3600 THEN 'under_1h'
            WHEN delay < 86400 THEN 'under_1d' ELSE 'day_or_more' END AS band,
       count(*) AS delivery_count,
       count(*) FILTER (is_repeat) AS repeat_count,
       max(delay) AS max_delay_seconds
FROM timed
GROUP BY ALL
