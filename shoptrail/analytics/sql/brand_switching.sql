-- Moves between the brands of a buyer's successive occasions in a category.
WITH bought AS (
    SELECT DISTINCT user_id, category_code, brand,
           dense_rank() OVER (PARTITION BY user_id, category_code ORDER BY event_time) AS occasion
    FROM shop_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND category_code IS NOT NULL
      AND brand IS NOT NULL AND event_time IS NOT NULL
), moves AS (
    SELECT a.category_code, a.brand AS from_brand, b.brand AS to_brand, count(*) AS move_count
    FROM bought AS a
    JOIN bought AS b ON a.user_id = b.user_id AND a.category_code = b.category_code
                    AND a.occasion + 1 = b.occasion
    GROUP BY ALL
)
SELECT *, move_count / sum(move_count) OVER (PARTITION BY category_code, from_brand) AS move_share
FROM moves
