-- Purchases per UTC day.
SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d') AS event_date, count(*) AS purchase_count
FROM shop_events
WHERE event_type = 'purchase'
GROUP BY ALL
ORDER BY 1 NULLS FIRST
