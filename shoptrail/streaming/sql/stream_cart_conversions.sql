-- Each delivered cart with the first purchase within an hour.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
             THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))
        END AS event_time)
    FROM event_feed
)
SELECT delivery_id, user_id, product_id, event_time AS carted_at,
       (SELECT min(bought.event_time) FROM feed AS bought
        WHERE bought.event_type = 'purchase'
          AND bought.user_id = cart.user_id AND bought.product_id = cart.product_id
          AND bought.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 1 HOUR
       ) AS purchased_at
FROM feed AS cart
WHERE event_type = 'cart'
  AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
