-- Events per type.
SELECT event_type, count(*) AS event_count
FROM shop_events
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS FIRST
