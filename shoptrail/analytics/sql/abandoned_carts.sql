-- Products carted a day before the table ends and not bought since.
WITH marked AS (
    SELECT *, max(event_time) FILTER (event_type = 'cart')
                  OVER (PARTITION BY user_id, product_id) AS last_cart_at
    FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, product_id, last_cart_at, count(*) FILTER (event_type = 'cart') AS cart_count,
       max(price) FILTER (event_type = 'cart' AND event_time = last_cart_at
                          AND price > 0 AND isfinite(price)) AS cart_price
FROM marked
WHERE last_cart_at <= (SELECT max(event_time) - INTERVAL 24 HOUR FROM shop_events)
GROUP BY ALL
HAVING count(*) FILTER (event_type = 'purchase' AND event_time >= last_cart_at) = 0
