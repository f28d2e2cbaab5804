-- Delivered prices below the product's lowest stored price.
WITH lows AS (
    SELECT product_id, min(price) AS previous_low
    FROM shop_events
    WHERE price > 0 AND isfinite(price)
    GROUP BY ALL
)
SELECT product_id, price, previous_low, min(received_at) AS first_received_at,
       count(*) AS delivery_count
FROM event_feed JOIN lows USING (product_id)
WHERE price > 0 AND price < previous_low
GROUP BY ALL
