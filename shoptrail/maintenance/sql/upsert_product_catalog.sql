-- Each product's latest known attributes over stored and delivered events.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
             THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))
        END AS event_time)
    FROM event_feed
)
SELECT product_id,
       first(category_id ORDER BY event_time DESC, category_id DESC)
           FILTER (category_id IS NOT NULL) AS category_id,
       first(category_code ORDER BY event_time DESC, category_code DESC)
           FILTER (category_code IS NOT NULL) AS category_code,
       first(brand ORDER BY event_time DESC, brand DESC)
           FILTER (brand IS NOT NULL) AS brand,
       first(price ORDER BY event_time DESC, price DESC)
           FILTER (price > 0 AND isfinite(price)) AS price,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM (SELECT * FROM shop_events UNION ALL BY NAME SELECT * FROM feed)
WHERE product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY product_id
