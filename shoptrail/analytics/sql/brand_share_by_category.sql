-- Each brand's share of a category's events and revenue.
WITH figures AS (
    SELECT category_code, brand, count(*) AS interaction_count,
           coalesce(sum(price) FILTER (
               event_type = 'purchase' AND price > 0 AND isfinite(price)), 0) AS revenue
    FROM shop_events
    WHERE category_code IS NOT NULL AND brand IS NOT NULL
    GROUP BY ALL
)
SELECT *, interaction_count / sum(interaction_count) OVER category AS interaction_share,
       revenue / nullif(sum(revenue) OVER category, 0) AS revenue_share
FROM figures
WINDOW category AS (PARTITION BY category_code)
