-- Nulls, different values and the commonest value of each column.
WITH counts(column_name, is_null, size) AS (
    SELECT 'event_time', event_time IS NULL, count(*) FROM shop_events GROUP BY event_time
    UNION ALL
    SELECT 'event_type', event_type IS NULL, count(*) FROM shop_events GROUP BY event_type
    UNION ALL
    SELECT 'product_id', product_id IS NULL, count(*) FROM shop_events GROUP BY product_id
    UNION ALL
    SELECT 'category_id', category_id IS NULL, count(*) FROM shop_events GROUP BY category_id
    UNION ALL
    SELECT 'category_code', category_code IS NULL, count(*) FROM shop_events GROUP BY category_code
    UNION ALL
    SELECT 'brand', brand IS NULL, count(*) FROM shop_events GROUP BY brand
    UNION ALL
    SELECT 'price', price IS NULL, count(*) FROM shop_events GROUP BY price
    UNION ALL
    SELECT 'user_id', user_id IS NULL, count(*) FROM shop_events GROUP BY user_id
    UNION ALL
    SELECT 'user_session', user_session IS NULL, count(*) FROM shop_events GROUP BY user_session
), names AS (
    SELECT unnest(['event_time', 'event_type', 'product_id', 'category_id', 'category_code',
                   'brand', 'price', 'user_id', 'user_session']) AS column_name
)
SELECT column_name,
       coalesce(sum(size), 0)::BIGINT AS row_count,
       coalesce(max(size) FILTER (is_null), 0) AS null_count,
       count(*) FILTER (NOT is_null) AS distinct_count,
       coalesce(max(size) FILTER (NOT is_null), 0) AS top_value_count
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
