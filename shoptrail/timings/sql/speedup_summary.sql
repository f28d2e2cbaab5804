-- Each ratio over all runs in which both of its cells are usable.
WITH usable AS (
    SELECT run_id, analysis, implementation, max(seconds) AS took
    FROM run_timings
    GROUP BY ALL
    HAVING count(*) = 1 AND took > 0 AND isfinite(took)
), definitions(ratio_name, dividend, divisor) AS (
    VALUES ('speedup_local_to_hosted_df', 'local_df', 'hosted_df'),
           ('speedup_local_to_hosted_sql', 'local_sql', 'hosted_sql'),
           ('ratio_local_df_to_sql', 'local_df', 'local_sql'),
           ('ratio_hosted_df_to_sql', 'hosted_df', 'hosted_sql')
), ratios AS (
    SELECT analysis, ratio_name, a.took / b.took AS ratio
    FROM usable AS a
    JOIN usable AS b USING (run_id, analysis)
    JOIN definitions ON a.implementation = dividend AND b.implementation = divisor
)
SELECT analysis, ratio_name, count(*) AS run_count, count(*) FILTER (ratio > 1) AS runs_above_one,
       exp(avg(ln(ratio))) AS geometric_mean, median(ratio) AS median_ratio
FROM ratios
GROUP BY ALL
