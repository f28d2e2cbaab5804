-- The ten most purchased products.
SELECT product_id, count(*) AS purchase_count
FROM shop_events
WHERE event_type = 'purchase'
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS FIRST
LIMIT 10
