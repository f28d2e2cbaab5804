-- Each day's purchases, revenue, buyers and orders.
WITH days AS (
    SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d') AS event_date,
           count(*) AS purchase_count,
           count(*) - count(*) FILTER (price > 0 AND isfinite(price)) AS unpriced_count,
           coalesce(sum(price) FILTER (price > 0 AND isfinite(price)), 0) AS revenue,
           count(DISTINCT user_id) AS buyer_count,
           count(DISTINCT user_session) AS order_count
    FROM shop_events
    WHERE event_type = 'purchase'
    GROUP BY ALL
)
SELECT *, revenue / nullif(order_count, 0) AS revenue_per_order FROM days
