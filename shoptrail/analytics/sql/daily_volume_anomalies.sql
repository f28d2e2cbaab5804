-- Each day's count per type against the median of the days around it.
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT timezone('UTC', event_time)::DATE AS day FROM shop_events)
), series AS (
    SELECT day, event_type, count(event_time) AS event_count
    FROM (SELECT day, unnest(['view', 'cart', 'purchase']) AS event_type FROM calendar)
    LEFT JOIN (SELECT *, timezone('UTC', event_time)::DATE AS day FROM shop_events)
        USING (day, event_type)
    GROUP BY ALL
), compared AS (
    SELECT day::VARCHAR AS event_date, event_type, event_count,
           (SELECT median(other.event_count) FROM series AS other
            WHERE other.event_type = series.event_type
              AND abs(other.day - series.day) BETWEEN 1 AND 7) AS typical_count
    FROM series
)
SELECT *, CASE WHEN event_count < typical_count / 2 THEN 'drop'
               WHEN event_count > typical_count * 2 THEN 'spike' ELSE 'normal' END AS status
FROM compared
