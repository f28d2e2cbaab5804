-- Moves between the categories of a session's successive views.
WITH moves AS (
    SELECT category_code AS from_category,
           lead(category_code)
               OVER (PARTITION BY user_session ORDER BY event_time, category_code) AS to_category
    FROM shop_events
    WHERE event_type = 'view' AND user_session IS NOT NULL AND category_code IS NOT NULL
      AND event_time IS NOT NULL
)
SELECT from_category, to_category, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS move_share
FROM moves
GROUP BY from_category, to_category
