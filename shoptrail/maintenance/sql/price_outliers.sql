-- Prices ten times off their product's median.
SELECT product_id, price, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count, usual_price
FROM (SELECT *, median(price) OVER (PARTITION BY product_id) AS usual_price
      FROM shop_events
      WHERE product_id IS NOT NULL AND price > 0 AND isfinite(price))
WHERE price >= usual_price * 10 OR price * 10 <= usual_price
GROUP BY product_id, price, usual_price
