WITH inactive AS (
    SELECT user_id FROM shop_events WHERE user_id IS NOT NULL
    EXCEPT
    SELECT user_id FROM shop_events
    WHERE event_time >= (SELECT max(event_time) - INTERVAL 336 HOUR FROM shop_events)
)
SELECT * REPLACE (
    CASE WHEN user_id IN (FROM inactive) THEN NULL ELSE user_id END AS user_id,
    CASE WHEN user_session IN (SELECT user_session FROM shop_events JOIN inactive USING (user_id))
         THEN NULL ELSE user_session END AS user_session)
FROM shop_events
