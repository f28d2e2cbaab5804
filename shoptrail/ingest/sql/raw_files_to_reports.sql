-- The numbered rows of the five reports over the exported events.
WITH filled_lines AS (
    SELECT *,
           row_number() OVER file AS place,
           first_value(line_text) OVER file = 'event_time,event_type,product_id,category_id,'
               || 'category_code,brand,price,user_id,user_session' AS header_ok,
           [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM export_lines
    WHERE trim(line_text, ' ') <> ''
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
), data_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
                THEN timezone('UTC', try_strptime(fields[1], '%Y-%m-%d %H:%M:%S UTC'))
           END AS event_time
    FROM filled_lines
    WHERE place > 1
), exported AS (
    SELECT event_time, fields[2] AS event_type, fields[5] AS category_code, fields[6] AS brand,
           try_cast(regexp_extract(fields[3], '^[+-]?\d+$') AS BIGINT) AS product_id
    FROM data_lines
)
SELECT '1_activity_distribution' AS analysis,
       row_number() OVER (ORDER BY count(*) DESC, event_type NULLS FIRST)::INT AS row_no,
       event_type AS item, count(*) AS item_count
FROM exported GROUP BY event_type
UNION ALL
SELECT '2_top_10_purchased_products',
       row_number() OVER (ORDER BY count(*) DESC, product_id NULLS FIRST)::INT AS row_no,
       product_id::VARCHAR, count(*)
FROM exported WHERE event_type = 'purchase' GROUP BY product_id QUALIFY row_no <= 10
UNION ALL
SELECT '3_top_categories',
       row_number() OVER (ORDER BY count(*) DESC, category_code)::INT AS row_no,
       category_code, count(*)
FROM exported WHERE category_code IS NOT NULL GROUP BY category_code QUALIFY row_no <= 15
UNION ALL
SELECT '4_top_brands',
       row_number() OVER (ORDER BY count(*) DESC, brand)::INT AS row_no, brand, count(*)
FROM exported WHERE brand IS NOT NULL GROUP BY brand QUALIFY row_no <= 15
UNION ALL
SELECT '5_daily_purchase_trend', row_number() OVER (ORDER BY day NULLS FIRST)::INT, day, count(*)
FROM (SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d') AS day
      FROM exported WHERE event_type = 'purchase')
GROUP BY day
