-- Events and users by day, type and category, with all subtotals.
SELECT grouping(event_date) = 0 AS by_date, grouping(event_type) = 0 AS by_type,
       grouping(category_code) = 0 AS by_category, event_date, event_type, category_code,
       count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, strftime(timezone('UTC', event_time), '%Y-%m-%d') AS event_date FROM shop_events)
GROUP BY CUBE (event_date, event_type, category_code)
HAVING count(*) > 0
