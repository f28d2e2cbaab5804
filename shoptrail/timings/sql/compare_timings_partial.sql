-- The comparison of three implementations.
WITH supplied AS (
    SELECT * FROM run_timings
    WHERE implementation IN ('hosted_df', 'local_df', 'local_sql')
), wide AS (
    SELECT run_id, analysis,
           max(seconds) FILTER (implementation = 'hosted_df') AS hosted_df,
           max(seconds) FILTER (implementation = 'local_df') AS local_df,
           max(seconds) FILTER (implementation = 'local_sql') AS local_sql
    FROM supplied
    WHERE run_id NOT IN (
        SELECT run_id FROM supplied GROUP BY run_id, analysis, implementation HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT run_id, analysis,
       hosted_df,
       local_df,
       local_sql,
       local_df / nullif(hosted_df, 0) AS speedup_local_to_hosted_df,
       local_df / nullif(local_sql, 0) AS ratio_local_df_to_sql
FROM wide
