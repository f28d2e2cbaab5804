-- The numbered rows of the five reports.
SELECT '1_activity_distribution' AS analysis,
       row_number() OVER (ORDER BY count(*) DESC, event_type NULLS FIRST)::INT AS row_no,
       event_type AS item, count(*) AS item_count
FROM shop_events GROUP BY event_type
UNION ALL
SELECT '2_top_10_purchased_products',
       row_number() OVER (ORDER BY count(*) DESC, product_id NULLS FIRST)::INT AS row_no,
       product_id::VARCHAR, count(*)
FROM shop_events WHERE event_type = 'purchase' GROUP BY product_id QUALIFY row_no <= 10
UNION ALL
SELECT '3_top_categories',
       row_number() OVER (ORDER BY count(*) DESC, category_code)::INT AS row_no,
       category_code, count(*)
FROM shop_events WHERE category_code IS NOT NULL GROUP BY category_code QUALIFY row_no <= 15
UNION ALL
SELECT '4_top_brands',
       row_number() OVER (ORDER BY count(*) DESC, brand)::INT AS row_no, brand, count(*)
FROM shop_events WHERE brand IS NOT NULL GROUP BY brand QUALIFY row_no <= 15
UNION ALL
SELECT '5_daily_purchase_trend', row_number() OVER (ORDER BY day NULLS FIRST)::INT, day, count(*)
FROM (SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d') AS day
      FROM shop_events WHERE event_type = 'purchase')
GROUP BY day
