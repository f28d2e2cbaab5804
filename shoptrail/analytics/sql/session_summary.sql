-- One row per session.
SELECT user_session, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(DISTINCT product_id) AS product_count,
       count(DISTINCT user_id) AS user_count,
       coalesce(sum(price) FILTER (
           event_type = 'purchase' AND price > 0 AND isfinite(price)), 0) AS revenue
FROM shop_events
WHERE user_session IS NOT NULL
GROUP BY ALL
