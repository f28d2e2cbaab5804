-- The comparison to three decimal places.
WITH supplied AS (
    SELECT * FROM run_timings
    WHERE implementation IN ('hosted_df', 'hosted_sql', 'local_df', 'local_sql')
), wide AS (
    SELECT run_id, analysis,
           max(seconds) FILTER (implementation = 'hosted_df') AS hosted_df,
           max(seconds) FILTER (implementation = 'hosted_sql') AS hosted_sql,
           max(seconds) FILTER (implementation = 'local_df') AS local_df,
           max(seconds) FILTER (implementation = 'local_sql') AS local_sql
    FROM supplied
    WHERE run_id NOT IN (
        SELECT run_id FROM supplied GROUP BY run_id, analysis, implementation HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT run_id, analysis,
       round(hosted_df, 3) AS hosted_df,
       round(hosted_sql, 3) AS hosted_sql,
       round(local_df, 3) AS local_df,
       round(local_sql, 3) AS local_sql,
       round(local_df / nullif(hosted_df, 0), 3) AS speedup_local_to_hosted_df,
       round(local_sql / nullif(hosted_sql, 0), 3) AS speedup_local_to_hosted_sql,
       round(local_df / nullif(local_sql, 0), 3) AS ratio_local_df_to_sql,
       round(hosted_df / nullif(hosted_sql, 0), 3) AS ratio_hosted_df_to_sql
FROM wide
