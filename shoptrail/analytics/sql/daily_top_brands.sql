-- Each day's fifteen busiest brands with their place the day before.
WITH ranked AS (
    SELECT day, brand, count(*) AS interaction_count,
           row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, brand)::INT AS row_no
    FROM (SELECT timezone('UTC', event_time)::DATE AS day, brand FROM shop_events)
    WHERE day IS NOT NULL AND brand IS NOT NULL
    GROUP BY day, brand
)
SELECT later.day::VARCHAR AS event_date, later.row_no, later.brand, later.interaction_count,
       earlier.row_no AS previous_row_no
FROM ranked AS later
LEFT JOIN ranked AS earlier ON earlier.brand = later.brand AND earlier.day = later.day - 1
WHERE later.row_no <= 15
