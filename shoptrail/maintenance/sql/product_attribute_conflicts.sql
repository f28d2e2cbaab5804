-- The attributes on which a product's events disagree.
WITH counted AS (
    SELECT product_id, attribute, text, count(*) AS events
    FROM (SELECT product_id, unnest(['category_id', 'category_code', 'brand']) AS attribute,
                 unnest([category_id::VARCHAR, category_code, brand]) AS text
          FROM shop_events)
    WHERE product_id IS NOT NULL AND text IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, attribute, count(*) AS value_count,
       first(text ORDER BY events DESC, text) AS usual_value,
       (sum(events) - max(events))::BIGINT AS other_rows
FROM counted
GROUP BY product_id, attribute
HAVING count(*) > 1
