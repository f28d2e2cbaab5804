-- Brands ranked after cleaning and filling in.
WITH cleaned AS (
    SELECT product_id, nullif(nfc_normalize(lower(trim(brand, ' '))), '') AS own_brand
    FROM shop_events
), usual AS (
    SELECT product_id, own_brand AS usual_brand
    FROM cleaned
    WHERE own_brand IS NOT NULL
    GROUP BY product_id, own_brand
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, own_brand) = 1
)
SELECT coalesce(own_brand, usual_brand) AS brand, count(*) AS interaction_count,
       count(*) - count(own_brand) AS filled_count,
       rank() OVER (ORDER BY count(*) DESC) AS brand_rank
FROM cleaned LEFT JOIN usual USING (product_id)
WHERE brand IS NOT NULL
GROUP BY brand
