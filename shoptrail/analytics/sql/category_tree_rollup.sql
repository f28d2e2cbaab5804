-- Events, purchases and users under each node of the category tree.
WITH split AS (
    SELECT event_type, user_id, regexp_extract_all(category_code, '[^.]+') AS levels
    FROM shop_events
), nodes AS (
    SELECT *, unnest(generate_series(1, len(levels)))::INT AS depth FROM split
)
SELECT array_to_string(levels[:depth], '.') AS category_path,
       CASE WHEN depth > 1 THEN array_to_string(levels[:depth - 1], '.') END AS parent_path,
       depth, count(*) AS interaction_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(DISTINCT user_id) AS user_count
FROM nodes
GROUP BY 1, 2, 3
