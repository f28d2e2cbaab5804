-- For each product, the ten with the most similar viewing sessions.
WITH members AS (
    SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM shop_events
    WHERE event_type = 'view' AND user_session IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_session, product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM members AS a JOIN members AS b USING (user_session)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT product_id,
       row_number() OVER (
           PARTITION BY product_id ORDER BY similarity DESC, other_product_id)::INT AS row_no,
       other_product_id, shared_sessions, similarity
FROM pairs
QUALIFY row_no <= 10
