-- Journeys per category that reach a view, then a cart, then a purchase.
WITH steps AS (
    SELECT * FROM shop_events
    WHERE user_session IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), viewed AS (
    SELECT *, min(event_time) FILTER (event_type = 'view')
                  OVER (PARTITION BY user_session, product_id) AS first_view
    FROM steps
), journeys AS (
    SELECT min(category_code) FILTER (event_type = 'view') AS category_code,
           min(event_time) FILTER (event_type = 'cart' AND event_time >= first_view) AS first_cart,
           max(event_time) FILTER (event_type = 'purchase') AS last_purchase
    FROM viewed
    WHERE first_view IS NOT NULL
    GROUP BY user_session, product_id
)
SELECT category_code, count(*) AS viewed, count(first_cart) AS carted,
       count(*) FILTER (last_purchase >= first_cart) AS purchased,
       carted / count(*) AS cart_rate, purchased / nullif(carted, 0) AS purchase_rate
FROM journeys
GROUP BY category_code
