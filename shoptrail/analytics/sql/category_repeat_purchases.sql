-- Each category's repeat buyers and their median wait.
WITH days AS (
    SELECT DISTINCT user_id, category_code, timezone('UTC', event_time)::DATE AS day
    FROM shop_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND category_code IS NOT NULL
      AND event_time IS NOT NULL
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY user_id, category_code ORDER BY day) AS gap
    FROM days
)
SELECT category_code, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       repeat_buyers / buyers AS repeat_rate, median(gap) AS median_gap_days
FROM gaps
GROUP BY category_code
