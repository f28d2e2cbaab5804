-- The timings of the five sources that are asked for.
SELECT run_id, analysis, seconds, implementation
FROM run_timings
WHERE implementation IN ('local_df', 'local_sql', 'hosted_df', 'hosted_sql', 'archived_df')
