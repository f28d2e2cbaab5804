-- The fifteen categories with the most events.
SELECT category_code, count(*) AS interaction_count
FROM shop_events
WHERE category_code IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 15
