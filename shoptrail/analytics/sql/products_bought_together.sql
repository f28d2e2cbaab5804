-- Pairs of products that share two or more baskets.
WITH members AS (
    SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM shop_events
    WHERE event_type = 'purchase' AND user_session IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_session, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
       count(*) / a.sessions AS confidence_a_to_b, count(*) / b.sessions AS confidence_b_to_a,
       confidence_a_to_b / (b.sessions / (SELECT count(DISTINCT user_session) FROM members)) AS lift
FROM members AS a JOIN members AS b USING (user_session)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.sessions, b.sessions
HAVING count(*) >= 2
