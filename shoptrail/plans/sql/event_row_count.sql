-- The number of stored events.
SELECT count(*) AS row_count FROM shop_events
