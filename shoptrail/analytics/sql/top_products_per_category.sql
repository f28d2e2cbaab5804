-- The ten most purchased products of each category.
SELECT category_code,
       row_number() OVER (category ORDER BY count(*) DESC, product_id)::INT AS row_no,
       product_id, count(*) AS purchase_count,
       count(*) / sum(count(*)) OVER category AS category_share
FROM shop_events
WHERE event_type = 'purchase' AND category_code IS NOT NULL AND product_id IS NOT NULL
GROUP BY category_code, product_id
WINDOW category AS (PARTITION BY category_code)
QUALIFY row_no <= 10
