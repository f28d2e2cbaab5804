-- The numbered rows of the five reports over all events but the crawlers'.
WITH crawlers AS (
    SELECT user_id
    FROM (SELECT user_id, event_type,
                 count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time)
                                RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute
          FROM shop_events
          WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
    GROUP BY user_id
    HAVING max(in_minute) >= 20 AND count(*) FILTER (event_type = 'purchase') = 0
), by_people AS (
    SELECT * FROM shop_events ANTI JOIN crawlers USING (user_id)
)
SELECT '1_activity_distribution' AS analysis,
       row_number() OVER (ORDER BY count(*) DESC, event_type NULLS FIRST)::INT AS row_no,
       event_type AS item, count(*) AS item_count
FROM by_people GROUP BY event_type
UNION ALL
SELECT '2_top_10_purchased_products',
       row_number() OVER (ORDER BY count(*) DESC, product_id NULLS FIRST)::INT AS row_no,
       product_id::VARCHAR, count(*)
FROM by_people WHERE event_type = 'purchase' GROUP BY product_id QUALIFY row_no <= 10
UNION ALL
SELECT '3_top_categories',
       row_number() OVER (ORDER BY count(*) DESC, category_code)::INT AS row_no,
       category_code, count(*)
FROM by_people WHERE category_code IS NOT NULL GROUP BY category_code QUALIFY row_no <= 15
UNION ALL
SELECT '4_top_brands',
       row_number() OVER (ORDER BY count(*) DESC, brand)::INT AS row_no, brand, count(*)
FROM by_people WHERE brand IS NOT NULL GROUP BY brand QUALIFY row_no <= 15
UNION ALL
SELECT '5_daily_purchase_trend', row_number() OVER (ORDER BY day NULLS FIRST)::INT, day, count(*)
FROM (SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d') AS day
      FROM by_people WHERE event_type = 'purchase')
GROUP BY day
