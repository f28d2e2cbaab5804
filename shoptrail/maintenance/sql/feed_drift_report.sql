WITH events AS (
    SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS received_date,
           event_type, product_id, category_code, brand, price FROM event_feed
    UNION ALL SELECT NULL, event_type, product_id, category_code, brand, price FROM shop_events
), counts AS (
    SELECT received_date, column_name, bucket, count(*) AS n
    FROM (SELECT received_date,
                 unnest(['event_type', 'product_id', 'category_code', 'brand', 'price']) AS column_name,
                 unnest([event_type, product_id::VARCHAR, category_code, brand,
                         CASE WHEN price > 0 AND isfinite(price) THEN floor(price / 10)::VARCHAR
                              WHEN price IS NOT NULL THEN 'other' END]) AS bucket
          FROM events)
    GROUP BY ALL
), sides AS (
    SELECT day, column_name, bucket,
           coalesce(sum(n) FILTER (received_date = day), 0) AS seen,
           coalesce(sum(n) FILTER (received_date IS NULL), 0) AS held
    FROM counts, (SELECT DISTINCT received_date AS day FROM counts WHERE received_date IS NOT NULL)
    GROUP BY ALL
), shares AS (
    SELECT *, seen / sum(seen) OVER one AS p, held / nullif(sum(held) OVER one, 0) AS q
    FROM sides WINDOW one AS (PARTITION BY day, column_name)
)
SELECT day AS received_date, column_name, sum(seen)::BIGINT AS row_count,
       sum(seen * (held = 0)::INT)::BIGINT AS unseen_count,
       sum(p * (bucket IS NULL)::INT) AS null_share,
       sum(q * (bucket IS NULL)::INT) AS stored_null_share,
       sum(CASE WHEN p = 0 THEN 0 ELSE p * log2(2 * p / (p + q)) END
           + CASE WHEN q = 0 THEN 0 ELSE q * log2(2 * q / (p + q)) END) / 2 AS divergence
FROM shares GROUP BY day, column_name
