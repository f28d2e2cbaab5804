-- Each product's purchases and rank in two successive weeks.
WITH feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
             THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))
        END AS event_time)
    FROM event_feed
), earlier AS (
    SELECT product_id, count(*) AS purchases_before,
           rank() OVER (ORDER BY count(*) DESC) AS rank_before
    FROM shop_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
      AND timezone('UTC', event_time)::DATE BETWEEN '2023-10-25' AND '2023-10-31'
    GROUP BY product_id
), later AS (
    SELECT product_id, count(*) AS purchases_after,
           rank() OVER (ORDER BY count(*) DESC) AS rank_after
    FROM feed
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
      AND timezone('UTC', event_time)::DATE BETWEEN '2023-11-01' AND '2023-11-07'
    GROUP BY product_id
)
SELECT product_id, purchases_before, purchases_after, rank_before, rank_after,
       purchases_after / purchases_before AS growth_ratio
FROM earlier FULL JOIN later USING (product_id)
