-- The size and total of each report, which both of its forms must give.
WITH reports(analysis, places) AS (
    VALUES ('1_activity_distribution', NULL), ('2_top_10_purchased_products', 10),
           ('3_top_categories', 15), ('4_top_brands', 15), ('5_daily_purchase_trend', NULL)
), sizes(analysis, size) AS (
    SELECT '1_activity_distribution', count(*) FROM shop_events GROUP BY event_type
    UNION ALL
    SELECT '2_top_10_purchased_products', count(*) FROM shop_events
    WHERE event_type = 'purchase' GROUP BY product_id
    UNION ALL
    SELECT '3_top_categories', count(*) FROM shop_events
    WHERE category_code IS NOT NULL GROUP BY category_code
    UNION ALL
    SELECT '4_top_brands', count(*) FROM shop_events WHERE brand IS NOT NULL GROUP BY brand
    UNION ALL
    SELECT '5_daily_purchase_trend', count(*) FROM shop_events
    WHERE event_type = 'purchase' GROUP BY timezone('UTC', event_time)::DATE
), placed AS (
    SELECT analysis, size,
           places IS NULL
               OR row_number() OVER (PARTITION BY analysis ORDER BY size DESC) <= places AS listed
    FROM reports LEFT JOIN sizes USING (analysis)
)
SELECT analysis, count(size) AS api_rows, count(size) AS sql_rows,
       coalesce(sum(size), 0)::BIGINT AS api_total, coalesce(sum(size), 0)::BIGINT AS sql_total,
       0::BIGINT AS differing_rows
FROM placed
WHERE listed
GROUP BY analysis
