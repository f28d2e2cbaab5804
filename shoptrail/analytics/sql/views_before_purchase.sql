-- The views that precede each user's first purchase of a product.
WITH bought AS (
    SELECT user_id, product_id, min(event_time) AS purchased_at
    FROM shop_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
      AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT bought.*, count(event_time) AS view_count, count(DISTINCT user_session) AS session_count,
       max(epoch_us(purchased_at) - epoch_us(event_time)) // 1000000 AS seconds_from_first_view,
       min(epoch_us(purchased_at) - epoch_us(event_time)) // 1000000 AS seconds_from_last_view
FROM bought
LEFT JOIN (SELECT * FROM shop_events WHERE event_type = 'view') AS seen
    ON seen.user_id = bought.user_id AND seen.product_id = bought.product_id
   AND event_time <= purchased_at
GROUP BY ALL
