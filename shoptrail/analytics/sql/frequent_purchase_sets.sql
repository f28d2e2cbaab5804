-- Frequent sets of products, grown one product at a time.
WITH RECURSIVE members AS (
    SELECT DISTINCT user_session, product_id, count(DISTINCT user_session) OVER () AS baskets
    FROM shop_events
    WHERE event_type = 'purchase' AND user_session IS NOT NULL AND product_id IS NOT NULL
), held AS (
    SELECT DISTINCT user_session, []::BIGINT[] AS product_ids, baskets FROM members
    UNION ALL
    SELECT user_session, list_append(product_ids, product_id), baskets
    FROM held JOIN members USING (user_session, baskets)
    WHERE len(product_ids) = 0 OR product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= greatest(2, baskets / 5000)
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS basket_count,
       count(*) / baskets AS support
FROM held
WHERE len(product_ids) > 0
GROUP BY product_ids, baskets
