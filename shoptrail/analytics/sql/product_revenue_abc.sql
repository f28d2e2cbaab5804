-- Products ranked and classed by revenue.
WITH revenues AS (
    SELECT product_id, sum(round(price * 100)::BIGINT)::BIGINT AS revenue_cents
    FROM shop_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND price BETWEEN 0.01 AND 1e9
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS row_no,
           sum(revenue_cents) OVER best_first AS through, sum(revenue_cents) OVER () AS total
    FROM revenues
    WINDOW best_first AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, row_no, through / total AS cumulative_share,
       CASE WHEN 100 * (through - revenue_cents) < 80 * total THEN 'A'
            WHEN 100 * (through - revenue_cents) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
