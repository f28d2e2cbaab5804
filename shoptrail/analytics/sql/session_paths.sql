-- Sessions per route through viewing, carting and buying.
WITH steps AS (
    SELECT user_session, event_time, event_type,
           list_position(['view', 'cart', 'purchase'], event_type) AS stage
    FROM shop_events
    WHERE stage > 0 AND user_session IS NOT NULL AND event_time IS NOT NULL
    QUALIFY event_type IS DISTINCT FROM
        lag(event_type) OVER (PARTITION BY user_session ORDER BY event_time, stage)
), routes AS (
    SELECT string_agg(event_type, '>' ORDER BY event_time, stage) AS event_path
    FROM steps
    GROUP BY user_session
)
SELECT event_path, count(*) AS session_count, count(*) / sum(count(*)) OVER () AS session_share
FROM routes
GROUP BY event_path
