-- Each day's views, carts and purchases with their ratios.
WITH days AS (
    SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d') AS event_date,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count
    FROM shop_events
    WHERE event_type IN ('view', 'cart', 'purchase')
    GROUP BY ALL
)
SELECT *, cart_count / nullif(view_count, 0) AS carts_per_view,
       purchase_count / nullif(cart_count, 0) AS purchases_per_cart,
       purchase_count / nullif(view_count, 0) AS purchases_per_view
FROM days
