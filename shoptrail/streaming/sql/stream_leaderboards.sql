-- The top products, categories and brands of the whole feed.
SELECT 'products' AS board,
       row_number() OVER (ORDER BY count(*) DESC, product_id NULLS FIRST)::INT AS row_no,
       product_id::VARCHAR AS item, count(*) AS item_count
FROM event_feed WHERE event_type = 'purchase' GROUP BY product_id QUALIFY row_no <= 10
UNION ALL
SELECT 'categories', row_number() OVER (ORDER BY count(*) DESC, category_code)::INT AS row_no,
       category_code, count(*)
FROM event_feed WHERE category_code IS NOT NULL GROUP BY category_code QUALIFY row_no <= 15
UNION ALL
SELECT 'brands', row_number() OVER (ORDER BY count(*) DESC, brand)::INT AS row_no, brand, count(*)
FROM event_feed WHERE brand IS NOT NULL GROUP BY brand QUALIFY row_no <= 15
