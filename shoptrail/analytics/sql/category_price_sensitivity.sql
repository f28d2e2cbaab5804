-- The within-product slope of cart rate on log price, per category.
WITH observations AS (
    SELECT category_code, product_id, ln(price) AS x, count(*) FILTER (event_type = 'view') AS w,
           count(*) FILTER (event_type = 'cart') / w AS y
    FROM shop_events
    WHERE category_code IS NOT NULL AND product_id IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY category_code, product_id, price
    HAVING w > 0
), centred AS (
    SELECT category_code, product_id, w,
           x - sum(w * x) OVER same_product / sum(w) OVER same_product AS dx,
           y - sum(w * y) OVER same_product / sum(w) OVER same_product AS dy
    FROM observations
    WINDOW same_product AS (PARTITION BY category_code, product_id)
    QUALIFY count(*) OVER same_product >= 2
)
SELECT category_code, count(DISTINCT product_id) AS product_count, count(*) AS observation_count,
       sum(w * dx * dy) / sum(w * dx * dx) AS slope
FROM centred
GROUP BY ALL
