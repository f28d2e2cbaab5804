-- Views, carts and purchases by UTC weekday and hour.
SELECT event_type,
       isodow(timezone('UTC', event_time))::INT AS weekday_no,
       hour(timezone('UTC', event_time))::INT AS hour_no,
       count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS share_of_type
FROM shop_events
WHERE event_type IN ('view', 'cart', 'purchase') AND event_time IS NOT NULL
GROUP BY 1, 2, 3
