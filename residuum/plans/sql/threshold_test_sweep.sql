WITH cohorts AS (
    SELECT comparison, unnest(['levene', 'student', 'welch']) AS test,
           if(area <= comparison, logerror, NULL) AS a, if(area > comparison, logerror, NULL) AS b
    FROM (SELECT unnest([1000, 2000, 3000, 4000]) AS comparison, logerror,
                 calculatedfinishedsquarefeet AS area
          FROM (FROM ({scored_sales}) UNION ALL BY NAME SELECT NULL AS id))
), outcomes AS MATERIALIZED ({cohort_tests})
SELECT comparison AS threshold, means.n_a, means.n_b, spreads.f AS levene_f,
       spreads.p_value AS levene_p, means.test, means.t AS t_statistic, means.df, means.p_value
FROM outcomes spreads JOIN outcomes means USING (comparison)
WHERE spreads.test = 'levene' AND means.test = if(spreads.p_value >= 0.05, 'student', 'welch')
