WITH cohorts AS (
    SELECT '' AS comparison, 'student' AS test,
           if(month(transactiondate) <= 6, logerror, NULL) AS a,
           if(month(transactiondate) > 6, logerror, NULL) AS b
    FROM (FROM ({sales}) UNION ALL BY NAME SELECT NULL AS parcelid)
)
SELECT n_a, n_b, mean_a, mean_b, t AS t_statistic, df, p_value FROM ({cohort_tests})
