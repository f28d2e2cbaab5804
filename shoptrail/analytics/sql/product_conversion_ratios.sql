-- The users who view, cart and buy each product.
WITH audiences AS (
    SELECT product_id,
           count(DISTINCT user_id) FILTER (event_type = 'view') AS viewers,
           count(DISTINCT user_id) FILTER (event_type = 'cart') AS carters,
           count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers
    FROM shop_events
    WHERE event_type IN ('view', 'cart', 'purchase')
      AND product_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, carters / nullif(viewers, 0) AS carters_per_viewer,
       buyers / nullif(carters, 0) AS buyers_per_carter,
       buyers / nullif(viewers, 0) AS buyers_per_viewer
FROM audiences
