-- The missing, repeated and unusable measurements.
WITH expected AS (
    SELECT run_id, analysis,
           unnest(['local_df', 'local_sql', 'hosted_df', 'hosted_sql']) AS implementation
    FROM (SELECT DISTINCT run_id, analysis FROM run_timings
          WHERE implementation IN ('local_df', 'local_sql', 'hosted_df', 'hosted_sql'))
), cells AS (
    SELECT expected.*, count(measured.run_id) AS row_count,
           count(*) FILTER (seconds > 0 AND isfinite(seconds)) AS usable
    FROM expected LEFT JOIN run_timings AS measured USING (run_id, analysis, implementation)
    GROUP BY ALL
)
SELECT run_id, analysis, implementation,
       CASE row_count WHEN 0 THEN 'missing' WHEN 1 THEN 'unusable' ELSE 'repeated' END AS problem,
       row_count
FROM cells
WHERE row_count <> 1 OR usable = 0
