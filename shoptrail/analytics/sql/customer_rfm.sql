-- Each buyer's recency, frequency and spend, scored from 1 to 5.
WITH buyers AS (
    SELECT user_id, (max(max(day)) OVER () - max(day))::INT AS recency_days,
           count(DISTINCT day) AS purchase_days, coalesce(sum(cents), 0)::BIGINT AS spend_cents,
           count(*) OVER () AS everyone
    FROM (SELECT user_id, timezone('UTC', event_time)::DATE AS day,
                 CASE WHEN price BETWEEN 0.01 AND 1e9 THEN round(price * 100)::BIGINT END AS cents
          FROM shop_events
          WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL)
    GROUP BY user_id
)
SELECT * EXCLUDE (everyone),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // everyone)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // everyone)::INT AS m_score
FROM buyers
