-- The fifteen brands with the most events.
SELECT brand, count(*) AS interaction_count
FROM shop_events
WHERE brand IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 15
