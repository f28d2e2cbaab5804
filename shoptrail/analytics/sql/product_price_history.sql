-- Each product's unbroken runs of one price.
WITH shown AS (
    SELECT product_id, event_time AS valid_from, max(price) AS price
    FROM shop_events
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ALL
), changes AS (
    SELECT * FROM shown
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, row_number() OVER by_time AS version_no, price, valid_from,
       lead(valid_from) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY product_id ORDER BY valid_from)
